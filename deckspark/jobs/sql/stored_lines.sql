SELECT DISTINCT * FROM deck_lines
