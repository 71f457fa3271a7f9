-- uses: usable_values
WITH placed AS (
    SELECT *, max(nth) FILTER (kind = 'section-label')
               OVER (PARTITION BY deck_id, fetched_at ORDER BY cell_no) AS section_pos
    FROM usable_values
), listed AS (
    SELECT deck_id, fetched_at, section_pos AS nth, sum(number) AS copies
    FROM placed
    WHERE kind = 'card-quantity'
    GROUP BY deck_id, fetched_at, section_pos
)
SELECT deck_id, fetched_at, nth AS section_pos, heading.text AS label,
       stated.number AS section_qty, CAST(coalesce(copies, 0) AS BIGINT) AS listed_qty
FROM (SELECT * FROM usable_values WHERE kind = 'section-label') AS heading
JOIN (SELECT * FROM usable_values WHERE kind = 'section-quantity') AS stated
    USING (deck_id, fetched_at, nth)
LEFT JOIN listed USING (deck_id, fetched_at, nth)
