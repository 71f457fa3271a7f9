SELECT sheet_id, tab_index, row_num, col_m AS deck_id
FROM sheet_rows
QUALIFY tab_index = max(tab_index) OVER (PARTITION BY sheet_id)
