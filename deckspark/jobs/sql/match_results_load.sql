-- uses: read_results_sheet
WITH filled AS (
    SELECT sheet_id, row_num,
           TRY_CAST(regexp_extract(tournament_id, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT)
               AS tournament_id,
           nullif(round_name, '') AS round_name, nullif(player_1, '') AS player_1,
           nullif(player_2, '') AS player_2, result_text
    FROM read_results_sheet
    WHERE result_text <> ''
    QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY row_num) > 1
)
SELECT *,
       CASE
           WHEN contains(result_text, 'was awarded') THEN 4
           WHEN contains(result_text, '0-0-3') THEN 3
           WHEN contains(result_text, player_2) THEN 2
           WHEN contains(result_text, player_1) THEN 1
           ELSE -9
       END AS result_code
FROM filled
