-- uses: page_values
SELECT deck_id, fetched_at,
       nullif(max(text) FILTER (kind = 'player'), '') AS player_name,
       nullif(regexp_extract(max(text) FILTER (kind = 'player-target'), '(?s)Index/(.*)', 1), '')
           AS player_username,
       nullif(max(text) FILTER (kind = 'tournament'), '') AS tournament_name,
       nullif(regexp_extract(
           max(text) FILTER (kind = 'tournament-target'), '/Tournament/View/([0-9]+)', 1
       ), '') AS tournament_number
FROM page_values
GROUP BY deck_id, fetched_at
