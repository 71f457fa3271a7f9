SELECT sheet_id, tab_index, row_num, col_a AS tournament_id, col_b AS round_name,
       col_c AS player_1, col_d AS player_2, col_e AS result_text
FROM sheet_rows
WHERE tab_index = 2
