-- uses: standings, match_results_load
WITH once AS (
    SELECT DISTINCT sheet_id, round_name, player_1, player_2, result_text, result_code
    FROM match_results_load
), gains AS (
    SELECT sheet_id, player_1 AS player,
           CASE
               WHEN result_code = 1 OR (result_code = 4 AND player_2 IS NULL) THEN 3
               WHEN result_code = 3 THEN 1
               ELSE 0
           END AS gain
    FROM once
    UNION ALL
    SELECT sheet_id, player_2, CASE result_code WHEN 2 THEN 3 WHEN 3 THEN 1 ELSE 0 END FROM once
), earned AS (
    SELECT sheet_id, player, CAST(sum(gain) AS BIGINT) AS earned_points
    FROM gains WHERE player IS NOT NULL GROUP BY ALL
), typed AS (
    SELECT sheet_id, player, max(points) AS typed_points FROM standings GROUP BY ALL
)
SELECT sheet_id, player, typed_points, earned_points,
       CASE
           WHEN typed_points IS NULL THEN 'no_points'
           WHEN earned_points IS NULL THEN 'no_matches'
           WHEN typed_points = earned_points THEN 'equal'
           ELSE 'different'
       END AS status
FROM typed FULL JOIN earned USING (sheet_id, player)
