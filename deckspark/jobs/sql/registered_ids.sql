SELECT username, min(player_id) AS registered_id
FROM id_registry
WHERE username IS NOT NULL AND player_id IS NOT NULL
GROUP BY username
