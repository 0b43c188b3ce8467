SELECT
    export_name,
    coalesce(name_date, modified_at) AS effective_at,
    if(name_date IS NULL, 'file_time', 'name') AS dated_by,
    file_count,
    row_number() OVER (ORDER BY effective_at DESC, modified_at DESC, export_name DESC) = 1 AS chosen
FROM (
    SELECT
        export_name,
        try_strptime(regexp_extract(export_name, '_(\d{4}-\d\d-\d\d)\.csv$', 1), '%Y-%m-%d')
            AS name_date,
        max(modified_at) AS modified_at,
        count(*) AS file_count
    FROM csv_files
    WHERE starts_with(export_name, 'plays_') AND ends_with(export_name, '.csv')
    GROUP BY export_name
)
