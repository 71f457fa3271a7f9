-- uses: extract_sections
SELECT deck_id, fetched_at,
       arg_max(section_qty, section_pos) AS stated_qty,
       arg_max(label, section_pos) AS last_label,
       arg_min(label, section_pos) AS first_label,
       bool_or(label = 'Companion') AS has_companion
FROM extract_sections
GROUP BY deck_id, fetched_at
