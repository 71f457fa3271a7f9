-- uses: page_headers
SELECT deck_id, fetched_at, player_name, player_username FROM page_headers
