-- uses: extract_sections, latest_fetches
SELECT deck_id, section_pos, label, section_qty, listed_qty
FROM extract_sections JOIN latest_fetches USING (deck_id, fetched_at)
