-- uses: deck_sides, main_cards
SELECT card,
       count(*) FILTER (outcome = 'win') AS wins,
       count(*) FILTER (outcome = 'loss') AS losses,
       count(*) FILTER (outcome = 'draw') AS draws,
       wins / count(*) AS win_rate
FROM deck_sides JOIN main_cards USING (deck_id)
GROUP BY card
