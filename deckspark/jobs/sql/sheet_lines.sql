-- uses: deck_id_list, deck_page_ingest
-- The card lines of each deck, once for every sheet that lists it.
SELECT *
FROM (SELECT DISTINCT sheet_id, deck_id FROM deck_id_list)
JOIN deck_page_ingest USING (deck_id)
