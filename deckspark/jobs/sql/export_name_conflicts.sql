-- uses: deck_file_names
SELECT player_name, file_name, count(*) OVER (PARTITION BY file_name) AS names_on_file,
       count(DISTINCT player_username) AS usernames, count(DISTINCT deck_id) AS decks
FROM deck_lines JOIN deck_file_names USING (player_name)
GROUP BY player_name, file_name
QUALIFY names_on_file > 1 OR usernames > 1 OR file_name = '_deck.txt'
