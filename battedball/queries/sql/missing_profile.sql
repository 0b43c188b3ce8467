-- uses: usable_rows, features
SELECT
    column_name,
    CASE
        WHEN is_numeric THEN 'double'
        WHEN ends_with(column_name, '_pitch') THEN 'boolean'
        ELSE 'string'
    END AS column_type,
    row_count,
    row_count - filled AS missing_count,
    missing_count / nullif(row_count, 0) AS missing_share
FROM (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (ball_id, season))) FROM usable_rows)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
LEFT JOIN features ON feature = column_name
