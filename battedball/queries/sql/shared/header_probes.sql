-- uses: page_tables
-- Each header in use, as a table of one cell.
SELECT header, count(DISTINCT page_id) AS page_count, [header] AS headers, ['x'] AS cells
FROM (
    SELECT page_id, unnest(if(headers[-1] IN ('Graphs', ''), headers[:-2], headers)) AS header
    FROM page_tables
)
GROUP BY header
