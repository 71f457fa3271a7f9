-- uses: classify_results
SELECT to_timestamp(floor(epoch(reported_at) / 3600) * 3600) AS hour_start, result_code,
       count(*) AS reports, count(DISTINCT tournament_number) AS tournament_count
FROM classify_results
GROUP BY ALL
