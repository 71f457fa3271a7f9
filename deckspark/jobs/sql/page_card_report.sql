-- uses: deck_page_ingest
WITH zoned AS (
    SELECT card, qty,
           unnest([
               'all', CASE sideboard WHEN 0 THEN 'main' WHEN 1 THEN 'sideboard' END,
               if(companion, 'companion', NULL)
           ]) AS zone
    FROM deck_page_ingest
    WHERE qty > 0
)
SELECT zone,
       CAST(row_number() OVER (PARTITION BY zone ORDER BY sum(qty) DESC, card) AS INT) AS place,
       card, CAST(sum(qty) AS BIGINT) AS total
FROM zoned
WHERE zone IS NOT NULL
GROUP BY zone, card
QUALIFY place <= 10
