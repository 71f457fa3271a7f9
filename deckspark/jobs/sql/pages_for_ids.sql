-- uses: deck_id_list
SELECT * FROM deck_pages SEMI JOIN deck_id_list USING (deck_id)
