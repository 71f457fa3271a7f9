-- uses: stored_lines, deck_page_ingest, latest_fetches
WITH winning AS (
    SELECT * FROM latest_fetches AS page
    WHERE NOT EXISTS (
        SELECT 1 FROM stored_lines WHERE deck_id = page.deck_id AND submitted_at >= page.fetched_at
    )
)
SELECT * EXCLUDE (submitted_at), submitted_at AS as_of, 'stored' AS origin
FROM stored_lines ANTI JOIN winning USING (deck_id)
UNION ALL
SELECT *, 'page' FROM deck_page_ingest JOIN winning USING (deck_id)
