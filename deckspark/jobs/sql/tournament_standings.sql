-- uses: duel_sides, match_log_upsert
WITH counted AS (
    SELECT tournament_number, player, outcome FROM duel_sides
    UNION ALL
    SELECT tournament_number, player_1, 'bye'
    FROM match_log_upsert
    WHERE result_code = 4 AND player_1 IS NOT NULL AND player_2 IS NULL
), records AS (
    SELECT tournament_number, player, count(*) FILTER (outcome = 'win') AS wins,
           count(*) FILTER (outcome = 'loss') AS losses,
           count(*) FILTER (outcome = 'draw') AS draws, count(*) FILTER (outcome = 'bye') AS byes,
           3 * wins + 3 * byes + draws AS points
    FROM counted
    GROUP BY tournament_number, player
), faced AS (
    SELECT side.tournament_number, side.player, sum(points) AS theirs
    FROM duel_sides AS side
    JOIN records ON records.tournament_number = side.tournament_number AND records.player = opponent
    GROUP BY ALL
)
SELECT records.*, CAST(coalesce(theirs, 0) AS BIGINT) AS opponent_points,
       CAST(rank() OVER (
           PARTITION BY tournament_number ORDER BY points DESC, coalesce(theirs, 0) DESC
       ) AS INT) AS place,
       points > 18 AS qualified
FROM records LEFT JOIN faced USING (tournament_number, player)
