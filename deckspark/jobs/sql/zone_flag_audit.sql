-- uses: deck_page_ingest, section_facts, latest_fetches
WITH flagged AS (
    SELECT deck_id, CAST(coalesce(sum(qty) FILTER (sideboard = 1), 0) AS BIGINT) AS flagged_qty
    FROM deck_page_ingest
    GROUP BY deck_id
), issues AS (
    SELECT deck_id,
           unnest([
               if(last_label <> 'Sideboard', 'not_sideboard', NULL),
               if(flagged_qty <> stated_qty, 'count_mismatch', NULL),
               if(has_companion AND first_label <> 'Companion', 'companion_not_first', NULL)
           ]) AS issue,
           last_label, stated_qty, flagged_qty
    FROM section_facts
    JOIN latest_fetches USING (deck_id, fetched_at)
    JOIN flagged USING (deck_id)
)
SELECT * FROM issues WHERE issue IS NOT NULL
