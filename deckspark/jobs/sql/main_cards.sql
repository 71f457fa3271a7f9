-- uses: listed_lines
SELECT DISTINCT deck_id, card FROM listed_lines WHERE sideboard = 0
