SELECT DISTINCT player_name FROM deck_lines WHERE player_name IS NOT NULL
