-- uses: page_values, page_rejects
SELECT * FROM page_values ANTI JOIN page_rejects USING (deck_id, fetched_at)
