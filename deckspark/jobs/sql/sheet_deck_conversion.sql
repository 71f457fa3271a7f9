-- uses: qualified_players
WITH entered AS (
    SELECT DISTINCT sheet_id, col_a AS player, lower(trim(col_b, ' ')) AS deck_name
    FROM sheet_rows
    WHERE tab_name = 'Deck Breakdown' AND col_a <> '' AND col_b <> ''
    QUALIFY row_number() OVER (PARTITION BY sheet_id, tab_index ORDER BY row_num) > 1
)
SELECT deck_name, count(*) AS entries, count(made_cut) AS qualified,
       count(made_cut) / count(*) AS conversion
FROM entered
LEFT JOIN (SELECT DISTINCT sheet_id, player, true AS made_cut FROM qualified_players)
    USING (sheet_id, player)
GROUP BY deck_name
