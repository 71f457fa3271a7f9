-- uses: fetched_lines
SELECT deck_id, fetched_at, pos, qty, card, sideboard FROM fetched_lines
