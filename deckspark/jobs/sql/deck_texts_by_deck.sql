-- uses: deck_cards
SELECT deck_id,
       concat(
           string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 0),
           E'\nSideboard\n',
           string_agg(copies || ' ' || card || E'\n', '' ORDER BY card) FILTER (sideboard = 1)
       ) AS deck_text
FROM (SELECT DISTINCT deck_id FROM deck_lines) LEFT JOIN deck_cards USING (deck_id)
GROUP BY deck_id
