-- uses: csv_records
WITH marked AS (
    SELECT *, (player_name, player_username, tournament_number) AS owner,
           (qty, card, sideboard, companion) AS entry,
           owner IS DISTINCT FROM lag(owner) OVER in_file AS new_deck,
           new_deck OR entry IS DISTINCT FROM lag(entry) OVER in_file AS new_line
    FROM csv_records
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
), numbered AS (
    SELECT *, CAST(sum(new_deck::INT) OVER in_file AS INT) AS deck_no,
           sum(new_line::INT) OVER in_file AS run_no
    FROM marked
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
), runs AS (
    SELECT file_name, deck_no, run_no, player_name, player_username, tournament_number,
           card, sideboard, companion,
           CAST(ceil(count(*) / greatest(max(qty), 1)) * greatest(max(qty), 1) AS BIGINT) AS copies
    FROM numbered
    GROUP BY ALL
), decks AS (
    SELECT file_name, deck_no, player_name, player_username, tournament_number,
           list({qty: copies, card: card, sideboard: sideboard, companion: companion}
                ORDER BY run_no) AS entries
    FROM runs
    GROUP BY ALL
), pasted AS (
    SELECT *, CAST(list_max([
        k FOR k IN range(1, len(entries) + 1)
        IF len(entries) % k = 0 AND repeat(entries[:len(entries) // k], k) IS NOT DISTINCT FROM entries
    ]) AS INT) AS pastes
    FROM decks
)
SELECT file_name, deck_no, CAST(unnest(range(len(entries) // pastes)) AS INT) AS pos,
       unnest(entries[:len(entries) // pastes], recursive := true),
       player_name, player_username, tournament_number, pastes
FROM pasted
