-- uses: drop_header
WITH typed AS (
    SELECT *, TRY_CAST(regexp_extract(points, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT) AS number
    FROM drop_header
)
SELECT sheet_id, tab_index, row_num, player, number AS points, CAST(number AS BIGINT) AS results,
       typed.points AS points_text
FROM typed
