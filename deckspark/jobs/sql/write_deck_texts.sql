-- uses: played_lines, player_card_counts
WITH texts AS (
    SELECT player_name, rtrim(regexp_replace(player_name, '[^\pL\pN _-]', '', 'g'), ' ') AS stem,
           concat(
               string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 0),
               E'\nSideboard\n',
               string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 1)
           ) AS deck_text
    FROM (SELECT DISTINCT player_name FROM played_lines WHERE player_name IS NOT NULL)
    LEFT JOIN player_card_counts USING (player_name)
    GROUP BY player_name
)
SELECT concat(
           stem, '~' || nullif(row_number() OVER (PARTITION BY stem ORDER BY player_name), 1),
           '_deck.txt'
       ) AS file_name,
       deck_text
FROM texts
