-- uses: played_lines
SELECT * FROM played_lines WHERE NOT companion AND sideboard IN (0, 1)
