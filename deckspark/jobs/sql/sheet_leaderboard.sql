-- uses: standings
WITH best AS (
    SELECT player, sheet_id, max(points) AS points
    FROM standings WHERE points IS NOT NULL GROUP BY ALL
)
SELECT player, count(*) AS sheets, CAST(sum(points) AS BIGINT) AS total_points,
       max(points) AS best_points, count(*) FILTER (points > 18) AS cuts,
       rank() OVER (ORDER BY sum(points) DESC) AS place
FROM best
GROUP BY player
