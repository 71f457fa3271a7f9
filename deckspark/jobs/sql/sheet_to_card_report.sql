-- uses: sheet_lines
WITH zoned AS (
    SELECT sheet_id, card, qty,
           unnest([
               'all', CASE sideboard WHEN 0 THEN 'main' WHEN 1 THEN 'sideboard' END,
               if(companion, 'companion', NULL)
           ]) AS zone
    FROM sheet_lines
    WHERE qty > 0
)
SELECT sheet_id, zone,
       CAST(row_number() OVER (PARTITION BY sheet_id, zone ORDER BY sum(qty) DESC, card) AS INT)
           AS place,
       card, CAST(sum(qty) AS BIGINT) AS total
FROM zoned
WHERE zone IS NOT NULL
GROUP BY sheet_id, zone, card
QUALIFY place <= 10
