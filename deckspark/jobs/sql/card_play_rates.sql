-- uses: listed_lines
WITH placed AS (
    SELECT coalesce(game_format, 'unknown') AS game_format, deck_id, sideboard, card, qty
    FROM listed_lines LEFT JOIN tournaments USING (tournament_number)
), fields AS (
    SELECT game_format, count(DISTINCT deck_id) AS field FROM placed GROUP BY game_format
)
SELECT game_format, sideboard, card, count(DISTINCT deck_id) AS decks,
       CAST(sum(qty) AS BIGINT) AS copies, copies / decks AS mean_copies, decks / field AS play_rate
FROM placed JOIN fields USING (game_format)
GROUP BY game_format, sideboard, card, field
