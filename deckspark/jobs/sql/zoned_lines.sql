-- uses: played_lines
-- Each played line once for every report zone that it is in.
WITH zoned AS (
    SELECT tournament_number, card, qty,
           unnest([
               'all', CASE sideboard WHEN 0 THEN 'main' WHEN 1 THEN 'sideboard' END,
               if(companion, 'companion', NULL)
           ]) AS zone
    FROM played_lines
)
SELECT * FROM zoned WHERE zone IS NOT NULL
