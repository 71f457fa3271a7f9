-- uses: stored_lines
SELECT * EXCLUDE (submitted_at) FROM stored_lines WHERE NOT companion AND sideboard IN (0, 1)
