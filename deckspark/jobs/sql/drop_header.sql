-- uses: drop_blanks
SELECT * FROM drop_blanks
QUALIFY row_number() OVER (PARTITION BY sheet_id, tab_index ORDER BY row_num) > 1
