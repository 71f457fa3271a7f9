-- uses: read_deck_id_sheet
SELECT sheet_id, row_num, deck_id
FROM read_deck_id_sheet
WHERE deck_id NOT IN ('', '#N/A', 'N/A', 'NA', 'ERROR')
