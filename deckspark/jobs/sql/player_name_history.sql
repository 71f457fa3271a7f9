WITH moments AS (
    SELECT player_username, submitted_at, min(player_name) AS player_name
    FROM deck_lines
    WHERE player_username IS NOT NULL AND player_name IS NOT NULL
    GROUP BY ALL
), renamings AS (
    SELECT * FROM moments
    QUALIFY player_name
        IS DISTINCT FROM lag(player_name) OVER (PARTITION BY player_username ORDER BY submitted_at)
)
SELECT player_username, submitted_at AS valid_from,
       lead(submitted_at) OVER (PARTITION BY player_username ORDER BY submitted_at) AS valid_to,
       player_name
FROM renamings
