-- uses: duel_sides
WITH scored AS (
    SELECT *, TRY_CAST(regexp_extract(result_text, ' won (\d)-\d-\d$', 1) AS INT) AS by_winner,
           TRY_CAST(regexp_extract(result_text, ' won \d-(\d)-\d$', 1) AS INT) AS by_loser,
           row_number() OVER (PARTITION BY player ORDER BY reported_at, match_id)
               - row_number() OVER (PARTITION BY player, outcome ORDER BY reported_at, match_id)
               AS island
    FROM duel_sides
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY player, outcome, island) AS run_length FROM scored
)
SELECT player, count(DISTINCT tournament_number) AS tournament_count,
       count(*) FILTER (outcome = 'win') AS wins,
       count(*) FILTER (outcome = 'loss') AS losses,
       count(*) FILTER (outcome = 'draw') AS draws,
       CAST(coalesce(sum(CASE outcome WHEN 'win' THEN by_winner WHEN 'loss' THEN by_loser END), 0)
            AS BIGINT) AS games_won,
       CAST(coalesce(sum(CASE outcome WHEN 'win' THEN by_loser WHEN 'loss' THEN by_winner END), 0)
            AS BIGINT) AS games_lost,
       coalesce(max(run_length) FILTER (outcome = 'win'), 0) AS longest_streak
FROM runs
GROUP BY player
