-- uses: standings
SELECT * EXCLUDE (points_text) FROM standings
