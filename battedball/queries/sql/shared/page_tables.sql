-- Each distinct page's headers and rows. Only the common character escapes are decoded here.
WITH visible AS (
    SELECT DISTINCT page_id, snapshot_date, season, status, regexp_replace(
        CASE WHEN status = 200 THEN html END,
        '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)', '<x>', 'g'
    ) AS html
    FROM result_pages
),
found AS (
    SELECT * EXCLUDE (html), nullif(regexp_extract(
        html,
        '(?s)<(?i:table)(\s[^>]*)?\s(?i:id)='
            || '("search_results"|''search_results''|search_results[\s>])'
            || '.*?(</(?i:table)>|$)'
    ), '') AS markup
    FROM visible
),
plain AS (
    SELECT * REPLACE (regexp_replace(
        replace(markup, '&nbsp;', chr(160)),
        '[\t-\r\x85\pZ]*<(/?[a-zA-Z]+)("[^"]*"|''[^'']*''|[^>"''])*>[\t-\r\x85\pZ]*', '<\1>', 'g'
    ) AS markup)
    FROM found
),
parts AS (
    SELECT * EXCLUDE (markup), list_transform(
        [regexp_extract_all(
            regexp_extract(markup, '(?is)<thead>(.*?)(</thead>|$)', 1), '(?is)<th>(.*?)(</th>|$)', 1
        )] || list_transform(
            regexp_extract_all(
                regexp_extract(markup, '(?is)<tbody>(.*?)(</tbody>|$)', 1),
                '(?is)<tr>(.*?)(</tr>|$)', 1
            ),
            lambda tr: regexp_extract_all(tr, '(?is)<td>(.*?)(</td>|$)', 1)
        ),
        lambda line: list_transform(line, lambda cell: cell
            .regexp_replace('</?[a-zA-Z]+>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&#x27;', '''').replace('&amp;', '&'))
    ) AS lines
    FROM plain
)
SELECT * EXCLUDE (lines), lines[1] AS headers, lines[2:] AS body FROM parts
