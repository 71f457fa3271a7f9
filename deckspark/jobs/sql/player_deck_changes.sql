-- uses: listed_lines
WITH successive AS (
    SELECT player_username, deck_id,
           lag(deck_id) OVER (PARTITION BY player_username ORDER BY min(submitted_at), deck_id)
               AS previous_deck_id
    FROM listed_lines
    WHERE player_username IS NOT NULL
    GROUP BY player_username, deck_id
    QUALIFY previous_deck_id IS NOT NULL
), compared AS (
    SELECT pair.player_username, pair.deck_id, previous_deck_id, card,
           sum(if(line.deck_id = previous_deck_id, qty, 0)) AS earlier,
           sum(if(line.deck_id = pair.deck_id, qty, 0)) AS later
    FROM (SELECT *, unnest([deck_id, previous_deck_id]) AS either FROM successive) AS pair
    JOIN listed_lines AS line
        ON line.player_username = pair.player_username AND line.deck_id = either
    GROUP BY ALL
)
SELECT player_username, deck_id, previous_deck_id,
       CAST(sum(least(earlier, later)) AS BIGINT) AS kept,
       CAST(sum(greatest(later - earlier, 0)) AS BIGINT) AS added,
       CAST(sum(greatest(earlier - later, 0)) AS BIGINT) AS removed
FROM compared
GROUP BY ALL
