-- uses: match_results_load
SELECT sheet_id, count(*) AS matches,
       count(*) FILTER (result_code = 1) AS player_1_wins,
       count(*) FILTER (result_code = 2) AS player_2_wins,
       count(*) FILTER (result_code = 3) AS draws,
       count(*) FILTER (result_code = 4) AS byes,
       count(*) FILTER (result_code = -9) AS left_over
FROM match_results_load
GROUP BY sheet_id
