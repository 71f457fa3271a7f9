-- uses: stored_lines, registered_ids
SELECT deck_id, pos, player_username, coalesce(stored_lines.player_id, registered_id) AS player_id,
       CASE
           WHEN stored_lines.player_id IS NOT NULL THEN 'stored'
           WHEN registered_id IS NOT NULL THEN 'registry'
           ELSE 'none'
       END AS id_source
FROM stored_lines LEFT JOIN registered_ids ON username = player_username
