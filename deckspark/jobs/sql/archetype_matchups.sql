-- uses: deck_sides
SELECT own.archetype, other.archetype AS opponent,
       count(*) FILTER (outcome = 'win') AS wins,
       count(*) FILTER (outcome = 'loss') AS losses,
       count(*) FILTER (outcome = 'draw') AS draws,
       wins / count(*) AS win_rate
FROM deck_sides
JOIN deck_labels AS own ON own.deck_id = deck_sides.deck_id
JOIN deck_labels AS other ON other.deck_id = opposing_deck_id
GROUP BY own.archetype, other.archetype
