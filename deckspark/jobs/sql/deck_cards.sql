-- uses: listed_lines
SELECT deck_id, sideboard, card, sum(qty) AS copies, min(submitted_at) AS since
FROM listed_lines
GROUP BY ALL
