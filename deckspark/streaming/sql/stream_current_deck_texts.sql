-- uses: listed_lines
WITH newest AS (
    SELECT player_username, deck_id, submitted_at
    FROM deck_lines
    WHERE player_username IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY player_username ORDER BY submitted_at DESC, deck_id DESC) = 1
), held AS (
    SELECT player_username, deck_id, sideboard, card, sum(qty) AS copies
    FROM listed_lines GROUP BY ALL
)
SELECT player_username, deck_id, submitted_at,
       concat(
           string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 0),
           E'\nSideboard\n',
           string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 1)
       ) AS deck_text
FROM newest LEFT JOIN held USING (player_username, deck_id)
GROUP BY player_username, deck_id, submitted_at
