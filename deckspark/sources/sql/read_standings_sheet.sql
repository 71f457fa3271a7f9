SELECT sheet_id, tab_index, row_num, col_i AS player, col_j AS points
FROM sheet_rows
WHERE tab_name = 'Player Results'
