-- uses: deck_id_list
SELECT *, 'https://decks.example/Decklist/View/' || deck_id AS url FROM deck_id_list
