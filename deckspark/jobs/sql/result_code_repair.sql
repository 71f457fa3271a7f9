-- uses: match_log_upsert
WITH sentences AS (
    SELECT *, lower(result_text) AS text,
           if(regexp_matches(text, ' won \d-\d-\d$'), text[:-11], NULL) AS winner
    FROM match_log_upsert
)
SELECT match_id, tournament_number, result_text, player_1, player_2, result_code,
       CASE
           WHEN regexp_full_match(text, '\d-\d-\d draw') AND text[1] = text[3] THEN 3
           WHEN text = lower(player_1) || ' was awarded a bye' THEN 4
           WHEN winner = lower(player_1) AND winner IS DISTINCT FROM lower(player_2) THEN 1
           WHEN winner = lower(player_2) AND winner IS DISTINCT FROM lower(player_1) THEN 2
       END AS proposed_code
FROM sentences
WHERE proposed_code <> result_code
