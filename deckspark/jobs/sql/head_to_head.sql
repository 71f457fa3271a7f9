-- uses: duel_sides
SELECT player AS player_a, opponent AS player_b, count(*) AS matches,
       count(*) FILTER (outcome = 'win') AS wins_a, count(*) FILTER (outcome = 'loss') AS wins_b,
       count(*) FILTER (outcome = 'draw') AS draws, max(reported_at) AS last_met
FROM duel_sides
WHERE player < opponent
GROUP BY ALL
