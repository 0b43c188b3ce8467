-- uses: extracted
SELECT
    * EXCLUDE (cells),
    (len(headers) - (headers[-1] IN ('Graphs', ''))::INT)::INT AS header_count,
    len(cells)::INT AS cell_count,
    if(cell_count = header_count + 1, cells[:-2], cells) AS cells_left,
    CASE
        WHEN len(list_filter(cells_left, lambda cell: cell <> '')) = 0 THEN 'empty'
        WHEN len(cells_left) <> header_count THEN 'wrong_width'
        WHEN cell_count > header_count THEN 'trimmed'
        ELSE 'intact'
    END AS verdict
FROM extracted
WHERE len(headers) > 0
