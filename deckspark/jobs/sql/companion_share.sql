-- uses: monthly_lines
WITH entered AS (
    SELECT game_format, month_start, deck_id,
           coalesce(min(card) FILTER (companion), '(none)') AS companion_card
    FROM monthly_lines
    GROUP BY game_format, month_start, deck_id
)
SELECT game_format, month_start, companion_card, count(*) AS decks,
       count(*) / sum(count(*)) OVER (PARTITION BY game_format, month_start) AS share
FROM entered
GROUP BY game_format, month_start, companion_card
