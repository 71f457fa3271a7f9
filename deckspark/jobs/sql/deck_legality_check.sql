-- uses: stored_lines, listed_lines
WITH broken AS (
    SELECT deck_id,
           count(*) FILTER (
               card IS NULL OR companion IS NULL OR qty IS NULL OR qty < 1
               OR sideboard IS NULL OR sideboard NOT IN (0, 1)
           ) AS bad_lines
    FROM stored_lines
    GROUP BY deck_id
), held AS (
    SELECT deck_id, card, sum(if(sideboard = 0, qty, 0)) AS main,
           sum(if(sideboard = 1, qty, 0)) AS side
    FROM listed_lines
    GROUP BY ALL
)
SELECT deck_id, CAST(coalesce(sum(main), 0) AS BIGINT) AS main_copies,
       CAST(coalesce(sum(side), 0) AS BIGINT) AS sideboard_copies, bad_lines,
       count(card) FILTER (card_type IS NULL) AS unknown_cards,
       count(card) FILTER (main + side > max_copies) AS over_limit_cards,
       main_copies >= 60 AND sideboard_copies <= 15
           AND bad_lines = 0 AND unknown_cards = 0 AND over_limit_cards = 0 AS legal
FROM broken LEFT JOIN held USING (deck_id) LEFT JOIN card_catalog USING (card)
GROUP BY deck_id, bad_lines
