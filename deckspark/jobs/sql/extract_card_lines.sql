-- uses: usable_values
SELECT deck_id, fetched_at, nth AS pos, quantity.number AS qty, name.text AS card
FROM (SELECT * FROM usable_values WHERE kind = 'card-quantity') AS quantity
JOIN (SELECT * FROM usable_values WHERE kind = 'card-name') AS name
    USING (deck_id, fetched_at, nth)
