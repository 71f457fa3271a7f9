-- uses: standings
SELECT sheet_id, tab_index, row_num, player, points FROM standings WHERE points > 18
