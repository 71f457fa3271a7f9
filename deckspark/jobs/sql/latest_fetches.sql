-- uses: fetch_verdicts
SELECT deck_id, max(fetched_at) AS fetched_at
FROM fetch_verdicts
WHERE reason IS NULL
GROUP BY deck_id
