-- uses: zoned_lines
SELECT tournament_number, zone,
       CAST(row_number() OVER (PARTITION BY tournament_number, zone ORDER BY sum(qty) DESC, card)
            AS INT) AS place,
       card, CAST(sum(qty) AS BIGINT) AS total
FROM zoned_lines
GROUP BY tournament_number, zone, card
QUALIFY place <= 10
