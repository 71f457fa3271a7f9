-- uses: match_log_upsert
SELECT match_id, tournament_number, result_text, result_code,
       CASE
           WHEN result_code = -9 THEN 'unread'
           WHEN player_1 = player_2 THEN 'same_name'
           WHEN result_code = 4 AND player_2 IS NOT NULL THEN 'bye_with_opponent'
           WHEN player_1 IS NULL OR (player_2 IS NULL AND result_code <> 4) THEN 'missing_player'
           WHEN result_code = 2 AND contains(result_text, player_1) THEN 'both_names'
           WHEN result_code = 1 AND NOT contains(result_text, player_1 || ' won') THEN 'not_a_win'
           WHEN result_code = 2 AND NOT contains(result_text, player_2 || ' won') THEN 'not_a_win'
       END AS reason
FROM match_log_upsert
WHERE reason IS NOT NULL
