-- uses: classify_results
SELECT match_id, tournament_number, nullif(round_name, '') AS round_name, player_1, player_2,
       result_text, result_code, reported_at, count(*) OVER (PARTITION BY match_id) AS reports
FROM classify_results
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY reported_at DESC, report_id DESC) = 1
