-- uses: page_headers
SELECT deck_id, fetched_at, tournament_name, tournament_number FROM page_headers
