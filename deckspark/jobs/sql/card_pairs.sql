-- uses: main_cards
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY card) AS holders FROM main_cards
)
SELECT a.card AS card_a, b.card AS card_b, count(*) AS decks, a.holders AS decks_a,
       b.holders AS decks_b,
       count(*) * (SELECT count(DISTINCT deck_id) FROM main_cards) / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b ON a.deck_id = b.deck_id AND a.card < b.card
GROUP BY a.card, b.card, a.holders, b.holders
HAVING count(*) >= 5
