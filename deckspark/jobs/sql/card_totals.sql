-- uses: stored_lines
SELECT card, count(*) AS line_count,
       CAST(sum(if(qty > 0, qty, 0)) AS BIGINT) AS copies,
       CAST(sum(if(qty > 0 AND sideboard = 0, qty, 0)) AS BIGINT) AS main_copies,
       CAST(sum(if(qty > 0 AND sideboard = 1, qty, 0)) AS BIGINT) AS sideboard_copies,
       CAST(sum(if(qty > 0 AND companion, qty, 0)) AS BIGINT) AS companion_copies
FROM stored_lines
WHERE card IS NOT NULL
GROUP BY card
