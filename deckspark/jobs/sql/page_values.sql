-- Every value on every distinct fetch, decoded: cells by kind and page order, and header links.
WITH visible AS (
    SELECT DISTINCT deck_id, fetched_at,
           regexp_replace(
               coalesce(html, ''), '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)', '', 'g'
           ) AS page
    FROM deck_pages
), cells AS (
    SELECT deck_id, fetched_at, unnest(found) AS cell, generate_subscripts(found, 1) AS cell_no
    FROM (SELECT *, regexp_extract_all(page, '(?s)<td\b[^>]*>.*?</td>') AS found FROM visible)
), kinds AS (
    SELECT *, regexp_extract(cell, '^<td[^>]*[" ]decklist-builder-([a-z-]+)-cell[" ]', 1) AS kind
    FROM cells
), elements AS (
    SELECT deck_id, fetched_at, unnest(['player', 'tournament']) AS element,
           unnest([
               regexp_extract(page, '(?s)<\w+[^>]*[" ]decklist-card-title-author[" ].*'),
               regexp_extract(page, '(?s)<\w+[^>]* class="decklist-card-info-tournament mr-3".*')
           ]) AS rest
    FROM visible
), links AS (
    SELECT *, regexp_extract(
               split_part(rest, '</' || regexp_extract(rest, '^<(\w+)', 1) || '>', 1),
               '(?s)<a\b[^>]*>.*?</a>'
           ) AS link
    FROM elements
), encoded AS (
    SELECT deck_id, fetched_at, kind, cell_no,
           if(kind = 'card-name', regexp_extract(cell, '(?s)<a\b[^>]*>.*?</a>'), cell) AS raw
    FROM kinds WHERE kind <> ''
    UNION ALL
    SELECT deck_id, fetched_at, element, NULL, link FROM links
    UNION ALL
    SELECT deck_id, fetched_at, element || '-target', NULL,
           regexp_extract(link, 'href="([^"]*)"', 1)
    FROM links
), decoded AS (
    SELECT deck_id, fetched_at, kind, cell_no,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(regexp_replace(raw, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+'),
               lambda piece: CASE
                   WHEN piece LIKE '&#x%;' THEN chr(CAST('0' || piece[3:-2] AS INT))
                   WHEN piece LIKE '&#%;' THEN chr(CAST(piece[3:-2] AS INT))
                   ELSE coalesce(MAP {
                       '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                       '&nbsp;': chr(160)
                   }[piece], piece)
               END
           ), ''), '') AS text
    FROM encoded
)
SELECT *,
       CAST(row_number() OVER (PARTITION BY deck_id, fetched_at, kind ORDER BY cell_no) - 1 AS INT)
           AS nth,
       CASE kind
           WHEN 'card-quantity'
               THEN TRY_CAST(regexp_extract(text, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT)
           WHEN 'section-quantity' THEN TRY_CAST(regexp_extract(text, '^[0-9]+') AS INT)
       END AS number
FROM decoded
