-- uses: stored_lines
SELECT unnest(['csv', 'txt']) AS extension, qty, nullif(card, '') AS card, sideboard, companion,
       nullif(player_name, '') AS player_name, player_id,
       nullif(tournament_name, '') AS tournament_name,
       nullif(tournament_number, '') AS tournament_number,
       nullif(player_username, '') AS player_username
FROM stored_lines
