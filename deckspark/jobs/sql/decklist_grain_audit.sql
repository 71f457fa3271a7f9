-- uses: decklist_csv_import
WITH counted AS (
    SELECT *, count(*) AS found FROM decklist_csv_import GROUP BY ALL
)
SELECT file_name, CAST(sum(found) AS BIGINT) AS records,
       count(*) FILTER (qty > 1) AS telling_lines, count(*) FILTER (found < qty) AS short_lines,
       CAST(coalesce(sum(qty - found) FILTER (found < qty), 0) AS BIGINT) AS missing_copies,
       CASE
           WHEN telling_lines = 0 THEN 'unknown'
           WHEN short_lines > telling_lines / 2 THEN 'line'
           ELSE 'copy'
       END AS grain
FROM counted
GROUP BY file_name
