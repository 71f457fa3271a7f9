SELECT * EXCLUDE (submitted_at) FROM deck_lines ORDER BY deck_id, pos LIMIT 10
