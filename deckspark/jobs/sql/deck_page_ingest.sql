-- uses: fetched_lines, latest_fetches, registered_ids
SELECT deck_id, pos, qty, card, sideboard, companion, player_name, registered_id AS player_id,
       tournament_name, tournament_number, player_username
FROM fetched_lines
JOIN latest_fetches USING (deck_id, fetched_at)
LEFT JOIN registered_ids ON username = player_username
