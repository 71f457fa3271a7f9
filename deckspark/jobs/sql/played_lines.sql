-- uses: stored_lines
SELECT * FROM stored_lines WHERE card IS NOT NULL AND qty > 0
