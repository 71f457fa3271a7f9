-- The accepted records of all decklist files, typed, with their line number in the file.
WITH split AS (
    SELECT file_name,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+')
               AS records
    FROM decklist_files
), trimmed AS (
    SELECT file_name, generate_subscripts(records, 1) AS line_no,
           regexp_replace(unnest(records), '\r$', '') AS record
    FROM split
), parsed AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(record || ',', '("[^"]*"|[^",])*,'),
               lambda field: if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
           ) AS fields
    FROM trimmed
    WHERE record <> ''
), headers AS (
    SELECT file_name, arg_min(fields, line_no) AS header
    FROM parsed
    GROUP BY file_name
    HAVING list_has_all(header, ['Card', 'Sideboard', 'Companion', 'Player_Name'])
), named AS (
    SELECT file_name, line_no,
           list_transform(
               ['Qty', 'Card', 'Sideboard', 'Companion', 'Player_Name', 'Player_Id',
                'Tournament_Name', 'Tournament_Number', 'Player_Username'],
               lambda title: nullif(fields[list_position(header, title)], '')
           ) AS texts,
           list_transform(
               texts, lambda text: regexp_extract(text, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1)
           ) AS digits
    FROM parsed JOIN headers USING (file_name)
    WHERE len(fields) = len(header) AND fields <> header
)
SELECT file_name, line_no, TRY_CAST(digits[1] AS INT) AS qty, texts[2] AS card,
       TRY_CAST(digits[3] AS INT) AS sideboard,
       CASE
           WHEN lower(texts[4]) IN ('true', '1') THEN true
           WHEN lower(texts[4]) IN ('false', '0') THEN false
       END AS companion,
       texts[5] AS player_name, TRY_CAST(digits[6] AS BIGINT) AS player_id,
       texts[7] AS tournament_name, texts[8] AS tournament_number, texts[9] AS player_username
FROM named
