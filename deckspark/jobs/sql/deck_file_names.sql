-- uses: distinct_players
SELECT player_name,
       rtrim(regexp_replace(player_name, '[^\pL\pN _-]', '', 'g'), ' ') || '_deck.txt' AS file_name
FROM distinct_players
