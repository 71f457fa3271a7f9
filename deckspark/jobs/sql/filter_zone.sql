-- uses: stored_lines
SELECT * EXCLUDE (submitted_at) FROM stored_lines WHERE sideboard = 1
