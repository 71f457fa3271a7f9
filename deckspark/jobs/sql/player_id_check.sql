SELECT new_id IS NULL OR EXISTS (SELECT 1 FROM id_registry WHERE player_id = new_id) AS taken, *
FROM id_candidates
