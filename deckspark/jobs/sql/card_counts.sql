-- uses: played_lines
SELECT card, CAST(sum(qty) AS BIGINT) AS total FROM played_lines GROUP BY card
