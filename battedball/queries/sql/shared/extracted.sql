-- uses: page_tables
SELECT * EXCLUDE (body), generate_subscripts(body, 1)::INT AS row_no, unnest(body) AS cells
FROM page_tables
