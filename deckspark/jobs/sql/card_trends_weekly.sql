-- uses: played_lines
WITH dated AS (
    SELECT CAST(date_trunc('week', make_timestamp(epoch_us(submitted_at))) AS DATE) AS week_start,
           deck_id, card
    FROM played_lines
), weeks AS (
    SELECT week_start, count(DISTINCT deck_id) AS field FROM dated GROUP BY week_start
), shares AS (
    SELECT week_start, card, count(DISTINCT deck_id) AS decks, decks / field AS share
    FROM dated JOIN weeks USING (week_start)
    GROUP BY week_start, card, field
), shown AS (
    SELECT week_start, card FROM shares UNION SELECT week_start + 7, card FROM shares
)
SELECT shown.week_start, shown.card, coalesce(now.decks, 0) AS decks,
       coalesce(now.share, 0) AS share,
       if(shown.week_start - 7 IN (SELECT week_start FROM weeks), coalesce(past.share, 0), NULL)
           AS previous_share,
       if(shown.week_start - 7 IN (SELECT week_start FROM weeks),
          coalesce(now.share, 0) - coalesce(past.share, 0), NULL) AS share_change
FROM shown
LEFT JOIN shares AS now ON now.week_start = shown.week_start AND now.card = shown.card
LEFT JOIN shares AS past ON past.week_start = shown.week_start - 7 AND past.card = shown.card
WHERE shown.week_start IN (SELECT week_start FROM weeks)
