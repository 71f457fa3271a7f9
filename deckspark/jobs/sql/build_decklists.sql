-- uses: deck_page_ingest
SELECT * FROM deck_page_ingest
