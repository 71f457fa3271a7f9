WITH counted AS (
    SELECT player_id, username, count(*) AS occurrences,
           player_id IS NOT NULL AND username IS NOT NULL AS is_complete,
           count(username) OVER (PARTITION BY player_id) AS holders,
           count(player_id) OVER (PARTITION BY username) AS ids
    FROM id_registry
    GROUP BY player_id, username
), issues AS (
    SELECT player_id, username,
           unnest([
               if(player_id IS NULL, 'no_id', NULL),
               if(username IS NULL, 'no_username', NULL),
               if(player_id NOT BETWEEN 1000000001 AND 1999999999, 'out_of_range', NULL),
               if(occurrences > 1, 'repeated', NULL),
               if(is_complete AND holders > 1, 'shared_id', NULL),
               if(is_complete AND ids > 1, 'several_ids', NULL)
           ]) AS issue,
           occurrences
    FROM counted
)
SELECT * FROM issues WHERE issue IS NOT NULL
