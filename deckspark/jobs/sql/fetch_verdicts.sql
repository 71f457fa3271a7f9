-- uses: page_values, page_headers
-- Every distinct fetch with its first fault, null if it is usable.
WITH tallies AS (
    SELECT deck_id, fetched_at,
           count(*) FILTER (kind = 'card-name') AS cards,
           count(*) FILTER (kind = 'card-name' AND text = '') AS bad_cards,
           count(*) FILTER (kind = 'card-quantity') AS quantities,
           count(*) FILTER (kind = 'card-quantity' AND number IS NULL) AS bad_quantities,
           count(*) FILTER (kind = 'section-label') AS headings,
           count(*) FILTER (kind = 'section-quantity') AS counts,
           min(nth) FILTER (kind = 'section-quantity' AND number IS NULL) AS first_bad_count
    FROM page_values
    GROUP BY deck_id, fetched_at
)
SELECT deck_id, fetched_at,
       CASE
           WHEN is_blank THEN 'no_html'
           WHEN player_name IS NULL OR player_username IS NULL THEN 'no_player'
           WHEN tournament_name IS NULL OR tournament_number IS NULL THEN 'no_tournament'
           WHEN bad_cards > 0 THEN 'bad_card'
           WHEN bad_quantities > 0 THEN 'bad_quantity'
           WHEN headings = 0 OR counts < headings OR first_bad_count < headings THEN 'bad_section'
           WHEN cards = 0 OR quantities = 0 THEN 'no_cards'
       END AS reason
FROM (SELECT DISTINCT deck_id, fetched_at, coalesce(html, '') = '' AS is_blank FROM deck_pages)
JOIN page_headers USING (deck_id, fetched_at)
JOIN tallies USING (deck_id, fetched_at)
