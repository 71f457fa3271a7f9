WITH entered AS (
    SELECT tournament_number, count(DISTINCT deck_id) AS decks,
           count(DISTINCT player_username) AS players, count(DISTINCT card) AS cards
    FROM deck_lines GROUP BY tournament_number
), played AS (
    SELECT tournament_number, count(DISTINCT match_id) AS matches
    FROM match_reports GROUP BY tournament_number
)
SELECT tournament_number, tournaments.tournament_number IS NOT NULL AS listed, game_format,
       starts_on, coalesce(decks, 0) AS decks, coalesce(players, 0) AS players,
       coalesce(cards, 0) AS cards, coalesce(matches, 0) AS matches
FROM tournaments
FULL JOIN entered USING (tournament_number)
FULL JOIN played USING (tournament_number)
