-- uses: listed_lines
SELECT player_name, sideboard, card, CAST(sum(qty) AS BIGINT) AS copies
FROM listed_lines
WHERE player_name IS NOT NULL
GROUP BY ALL
