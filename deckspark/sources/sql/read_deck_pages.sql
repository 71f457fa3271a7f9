SELECT deck_id, fetched_at, html FROM deck_pages
