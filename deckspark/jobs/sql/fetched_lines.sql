-- uses: attach_deck_metadata, section_facts, usable_values
-- The marked lines of every usable fetch. Unpaired quantities count towards the sideboard.
WITH later AS (
    SELECT deck_id, fetched_at, nth AS pos,
           sum(number) OVER (PARTITION BY deck_id, fetched_at ORDER BY nth DESC) - number AS copies
    FROM usable_values
    WHERE kind = 'card-quantity'
)
SELECT deck_id, pos, qty, card, CAST(later.copies < stated_qty AS INT) AS sideboard,
       pos = 0 AND has_companion AS companion,
       player_name, tournament_name, tournament_number, player_username, fetched_at
FROM attach_deck_metadata
JOIN later USING (deck_id, fetched_at, pos)
JOIN section_facts USING (deck_id, fetched_at)
