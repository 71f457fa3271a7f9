-- uses: csv_zone_totals
SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY total DESC, card) AS INT) AS place,
       card, total
FROM csv_zone_totals
QUALIFY place <= 10
