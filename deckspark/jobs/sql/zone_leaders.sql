-- uses: zoned_lines
SELECT zone,
       CAST(row_number() OVER (PARTITION BY zone ORDER BY sum(qty) DESC, card) AS INT) AS place,
       card, CAST(sum(qty) AS BIGINT) AS total
FROM zoned_lines
GROUP BY zone, card
QUALIFY place <= 10
