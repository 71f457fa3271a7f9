-- uses: extract_card_lines, section_facts
SELECT deck_id, fetched_at, pos, qty, card, pos = 0 AND has_companion AS companion
FROM extract_card_lines JOIN section_facts USING (deck_id, fetched_at)
