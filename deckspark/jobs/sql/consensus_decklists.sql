-- uses: deck_cards
WITH slots AS (
    SELECT archetype, sideboard, card, unnest(range(CAST(copies AS BIGINT))) + 1 AS nth
    FROM deck_cards JOIN deck_labels USING (deck_id)
), taken AS (
    SELECT archetype, sideboard, card, nth, count(*) AS support
    FROM slots
    GROUP BY archetype, sideboard, card, nth
    QUALIFY row_number() OVER (PARTITION BY archetype, sideboard ORDER BY count(*) DESC, card, nth)
        <= if(sideboard = 0, 60, 15)
)
SELECT archetype, sideboard, card, CAST(count(*) AS INT) AS copies, arg_min(support, nth) AS decks
FROM taken
GROUP BY ALL
