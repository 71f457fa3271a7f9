-- uses: deck_id_list, deck_page_ingest
SELECT deck_id, pos, CAST(unnest(range(qty)) AS INT) AS copy_no, * EXCLUDE (deck_id, pos)
FROM deck_page_ingest SEMI JOIN deck_id_list USING (deck_id)
