-- uses: extract_card_lines, page_headers
SELECT * FROM extract_card_lines LEFT JOIN page_headers USING (deck_id, fetched_at)
