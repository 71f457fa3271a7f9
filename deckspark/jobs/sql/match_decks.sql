-- uses: match_log_upsert
WITH handed_in AS (
    SELECT tournament_number AS event, player_name, submitted_at, max(deck_id) AS deck_id
    FROM deck_lines
    WHERE player_name IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, tournament_number, player_1, player_2, one.deck_id AS deck_1,
       two.deck_id AS deck_2, result_code
FROM match_log_upsert
ASOF LEFT JOIN handed_in AS one ON one.event = tournament_number
    AND one.player_name = player_1 AND reported_at >= one.submitted_at
ASOF LEFT JOIN handed_in AS two ON two.event = tournament_number
    AND two.player_name = player_2 AND reported_at >= two.submitted_at
