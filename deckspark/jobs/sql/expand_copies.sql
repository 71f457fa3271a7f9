-- uses: stored_lines
SELECT deck_id, pos, CAST(unnest(range(qty)) AS INT) AS copy_no,
       * EXCLUDE (deck_id, pos, submitted_at)
FROM stored_lines
