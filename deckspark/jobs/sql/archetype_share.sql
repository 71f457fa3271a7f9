-- uses: monthly_lines
WITH counted AS (
    SELECT game_format, month_start, archetype, count(DISTINCT deck_id) AS decks,
           count(DISTINCT player_username) AS players
    FROM monthly_lines JOIN deck_labels USING (deck_id)
    GROUP BY ALL
)
SELECT *, decks / sum(decks) OVER (PARTITION BY game_format, month_start) AS share,
       CAST(rank() OVER (PARTITION BY game_format, month_start ORDER BY decks DESC) AS INT) AS place
FROM counted
