-- uses: deck_cards
WITH contents AS (
    SELECT deck_id, list_sort(list({'zone': sideboard, 'card': card, 'copies': copies})) AS content,
           min(since) AS since
    FROM deck_cards
    GROUP BY deck_id
)
SELECT deck_id,
       first_value(deck_id) OVER (PARTITION BY content ORDER BY since, deck_id) AS first_deck_id,
       count(*) OVER (PARTITION BY content) AS group_size
FROM contents
QUALIFY group_size > 1
