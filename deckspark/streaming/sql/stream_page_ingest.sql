-- uses: fetched_lines, latest_fetches
SELECT * FROM fetched_lines SEMI JOIN latest_fetches USING (deck_id, fetched_at)
