-- Every record after a file's first, with that first record as its headers.
WITH split AS (
    SELECT file_id, export_name, regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
    ).list_filter(lambda line: line <> '').list_transform(
        lambda line: regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1).list_transform(
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        )
    ) AS records
    FROM csv_files
)
SELECT file_id, row_no, export_name, headers, list_transform(fields, lambda field: CASE
    WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>')
        AND len(fields) <= len(headers)
    THEN field
END) AS cells,
len(fields) > len(headers) AS malformed,
try_cast(regexp_extract(cells[list_position(headers, 'Season')], '^[0-9]{4}$') AS BIGINT) AS season
FROM (
    SELECT
        file_id,
        export_name,
        records[1] AS headers,
        generate_subscripts(records[2:], 1)::INT AS row_no,
        unnest(records[2:]) AS fields
    FROM split
)
