-- uses: csv_records, render_deck_texts
WITH stems AS (
    SELECT DISTINCT player_name,
           rtrim(regexp_replace(player_name, '[^\pL\pN _-]', '', 'g'), ' ') AS stem
    FROM csv_records
    WHERE player_name IS NOT NULL
)
SELECT player_name,
       concat(
           stem, '~' || nullif(row_number() OVER (PARTITION BY stem ORDER BY player_name), 1),
           '_deck.txt'
       ) AS file_name,
       coalesce(deck_text, E'\nSideboard\n') AS deck_text
FROM stems LEFT JOIN render_deck_texts USING (player_name)
