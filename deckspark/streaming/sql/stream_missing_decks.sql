WITH named AS (
    SELECT tournament_number, unnest([player_1, player_2]) AS player, reported_at
    FROM match_reports
), playing AS (
    SELECT tournament_number, player, min(reported_at) AS first_result_at
    FROM named WHERE player <> '' GROUP BY ALL
), entered AS (
    SELECT tournament_number, player_name AS player, min(submitted_at) AS first_deck_at
    FROM deck_lines GROUP BY ALL
)
SELECT *, if(first_deck_at IS NULL, 'missing', 'late') AS status
FROM playing LEFT JOIN entered USING (tournament_number, player)
WHERE first_deck_at IS NULL OR first_deck_at > first_result_at
