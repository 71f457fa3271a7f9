-- uses: fetched_lines, fetch_verdicts
WITH successive AS (
    SELECT deck_id, fetched_at,
           lag(fetched_at) OVER (PARTITION BY deck_id ORDER BY fetched_at) AS previous_fetched_at
    FROM fetch_verdicts
    WHERE reason IS NULL
    QUALIFY previous_fetched_at IS NOT NULL
)
SELECT pair.deck_id, pair.fetched_at, previous_fetched_at, sideboard, card,
       CAST(sum(if(line.fetched_at = previous_fetched_at, qty, 0)) AS BIGINT) AS old_qty,
       CAST(sum(if(line.fetched_at = pair.fetched_at, qty, 0)) AS BIGINT) AS new_qty
FROM successive AS pair
JOIN fetched_lines AS line
    ON line.deck_id = pair.deck_id AND line.fetched_at IN (pair.fetched_at, previous_fetched_at)
WHERE qty > 0 AND NOT companion
GROUP BY ALL
HAVING old_qty <> new_qty
