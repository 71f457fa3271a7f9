-- uses: sheet_lines, qualified_players
WITH held AS (
    SELECT sheet_id, deck_id, player_name AS player, card, sum(qty) AS copies
    FROM sheet_lines WHERE qty > 0 AND NOT companion GROUP BY ALL
)
SELECT card, count(*) AS entries, count(made_cut) AS qualified_entries,
       CAST(coalesce(sum(copies) FILTER (made_cut), 0) AS BIGINT) AS qualified_copies,
       count(made_cut) / count(*) AS conversion
FROM held
LEFT JOIN (SELECT DISTINCT sheet_id, player, true AS made_cut FROM qualified_players)
    USING (sheet_id, player)
GROUP BY card
