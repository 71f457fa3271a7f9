-- uses: match_log_upsert, player_name_history, registered_ids
WITH seats AS (
    SELECT match_id, 1 AS seat, tournament_number, player_1 AS player, reported_at
    FROM match_log_upsert
    UNION ALL
    SELECT match_id, 2, tournament_number, player_2, reported_at FROM match_log_upsert
), found AS (
    SELECT *,
           (SELECT list(DISTINCT player_username) FROM deck_lines AS line
            WHERE line.player_name = player AND line.tournament_number = seats.tournament_number
              AND player_username IS NOT NULL) AS entered,
           (SELECT list(DISTINCT player_username) FROM player_name_history
            WHERE player_name = player AND valid_from <= reported_at
              AND (valid_to IS NULL OR reported_at < valid_to)) AS named
    FROM seats
    WHERE player IS NOT NULL
), counted AS (
    SELECT match_id, seat, tournament_number, player,
           CASE WHEN entered IS NOT NULL THEN 'tournament'
                WHEN named IS NOT NULL THEN 'history'
                ELSE 'none' END AS basis,
           coalesce(len(coalesce(entered, named)), 0) AS candidates,
           CASE WHEN candidates = 1 THEN coalesce(entered, named)[1] END AS sole
    FROM found
), linked AS (
    SELECT * EXCLUDE (sole),
           CASE WHEN count(*) OVER (PARTITION BY match_id, sole) = 1 THEN sole END AS username
    FROM counted
)
SELECT linked.*, registered_id AS player_id FROM linked LEFT JOIN registered_ids USING (username)
