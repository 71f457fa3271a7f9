-- uses: match_log_upsert
-- Every won or drawn match between two different named players, once from each seat.
WITH seated AS (
    SELECT *, unnest([1, 2]) AS seat
    FROM match_log_upsert
    WHERE player_1 <> player_2 AND result_code IN (1, 2, 3)
)
SELECT match_id, tournament_number, reported_at, result_text, seat,
       if(seat = 1, player_1, player_2) AS player, if(seat = 1, player_2, player_1) AS opponent,
       CASE result_code WHEN 3 THEN 'draw' WHEN seat THEN 'win' ELSE 'loss' END AS outcome
FROM seated
