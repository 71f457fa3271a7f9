-- uses: duel_sides, match_decks
SELECT duel_sides.*, if(seat = 1, deck_1, deck_2) AS deck_id,
       if(seat = 1, deck_2, deck_1) AS opposing_deck_id
FROM duel_sides JOIN match_decks USING (match_id)
