-- uses: played_lines
SELECT CAST(make_timestamp(epoch_us(submitted_at)) AS DATE) AS submitted_on,
       CAST(row_number() OVER (PARTITION BY submitted_on ORDER BY sum(qty) DESC, card) AS INT)
           AS place,
       card, CAST(sum(qty) AS BIGINT) AS total
FROM played_lines
GROUP BY submitted_on, card
QUALIFY place <= 10
