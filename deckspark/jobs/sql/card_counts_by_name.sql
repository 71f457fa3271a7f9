-- uses: csv_zone_totals
WITH ends AS (
    SELECT 'asc' AS direction, row_number() OVER (ORDER BY card) AS place, card, total
    FROM csv_zone_totals WHERE zone = 'all'
    UNION ALL
    SELECT 'desc', row_number() OVER (ORDER BY card DESC), card, total
    FROM csv_zone_totals WHERE zone = 'all'
)
SELECT direction, CAST(place AS INT) AS place, card, total FROM ends WHERE place <= 15
