-- uses: csv_records, well_formed, named
SELECT
    export_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(cell) - count(*) FILTER (
        regexp_full_match(cell, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
        AND isfinite(try_cast(cell AS DOUBLE))
    ) AS non_number_count,
    CASE
        WHEN non_number_count > 0 THEN 'string'
        WHEN null_count = 0 AND bool_and(regexp_full_match(cell, '[ \t]*[+-]?[0-9]{1,18}[ \t]*'))
            THEN 'bigint'
        ELSE 'double'
    END AS inferred_type
FROM named UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id, row_no, export_name, season)))
)
GROUP BY export_name, column_name
