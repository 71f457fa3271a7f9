-- uses: compress_decks
SELECT player_name,
       concat(
           string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 0),
           E'\nSideboard\n',
           string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 1)
       ) AS deck_text
FROM compress_decks
GROUP BY player_name
