-- uses: monthly_lines
WITH held AS (
    SELECT DISTINCT game_format, deck_id, card
    FROM monthly_lines
    WHERE card IS NOT NULL AND qty > 0 AND sideboard = 0 AND NOT companion
), fields AS (
    SELECT game_format, count(DISTINCT deck_id) AS field, greatest(5, field / 20) AS needed
    FROM held GROUP BY game_format
), ones AS (
    SELECT * FROM held JOIN fields USING (game_format)
    QUALIFY count(*) OVER (PARTITION BY game_format, card) >= needed
), twos AS (
    SELECT game_format, deck_id, [a.card, b.card] AS cards
    FROM ones AS a JOIN ones AS b USING (game_format, deck_id)
    WHERE a.card < b.card
    QUALIFY count(*) OVER (PARTITION BY game_format, a.card, b.card) >= a.needed
), threes AS (
    SELECT game_format, deck_id, list_append(twos.cards, card) AS cards
    FROM twos JOIN ones USING (game_format, deck_id)
    WHERE twos.cards[-1] < card
    QUALIFY count(*) OVER (PARTITION BY game_format, twos.cards, card) >= needed
), fours AS (
    SELECT game_format, deck_id, list_append(threes.cards, card) AS cards
    FROM threes JOIN ones USING (game_format, deck_id)
    WHERE threes.cards[-1] < card
)
SELECT game_format, cards, count(*) AS decks, count(*) / field AS support
FROM (SELECT * FROM threes UNION ALL SELECT * FROM fours) JOIN fields USING (game_format)
GROUP BY game_format, cards, field, needed
HAVING count(*) >= needed
