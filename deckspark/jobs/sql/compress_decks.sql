-- uses: csv_records
SELECT player_name, sideboard, card, count(*) AS copies
FROM csv_records
WHERE player_name IS NOT NULL AND card IS NOT NULL AND NOT companion AND sideboard IN (0, 1)
GROUP BY ALL
