-- uses: csv_records
WITH zoned AS (
    SELECT card,
           unnest([
               'all', CASE sideboard WHEN 0 THEN 'main' WHEN 1 THEN 'sideboard' END,
               if(companion, 'companion', NULL)
           ]) AS zone
    FROM csv_records
)
SELECT zone, card, count(*) AS total
FROM zoned
WHERE zone IS NOT NULL AND card IS NOT NULL
GROUP BY zone, card
