WITH once AS (
    SELECT DISTINCT * REPLACE (
        nullif(player_1, '') AS player_1, nullif(player_2, '') AS player_2,
        nullif(result_text, '') AS result_text
    )
    FROM match_reports
)
SELECT *,
       CASE
           WHEN contains(result_text, 'was awarded') THEN 4
           WHEN contains(result_text, '0-0-3') THEN 3
           WHEN contains(result_text, player_2) THEN 2
           WHEN contains(result_text, player_1) THEN 1
           ELSE -9
       END AS result_code
FROM once
