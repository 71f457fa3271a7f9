-- uses: monthly_lines
WITH visits AS (
    SELECT DISTINCT player_username, month_start,
           min(month_start) OVER (PARTITION BY player_username) AS cohort_month
    FROM monthly_lines
    WHERE player_username IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT player_username) AS size FROM visits GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INT) AS months_later,
       count(*) AS players, count(*) / size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, size
