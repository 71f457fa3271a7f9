-- uses: deck_urls, latest_fetches
SELECT deck_id, url,
       if(deck_id IN (SELECT deck_id FROM deck_pages), 'rejected', 'missing') AS status,
       count(DISTINCT sheet_id) AS sheets
FROM deck_urls ANTI JOIN latest_fetches USING (deck_id)
GROUP BY deck_id, url
