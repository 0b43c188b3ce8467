-- uses: kept_rows
SELECT page_id, snapshot_date, season, status, CASE
    WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
    WHEN headers IS NULL THEN 'no_table'
    WHEN len(headers) = 0 THEN 'no_headers'
    ELSE 'no_rows'
END AS reason
FROM page_tables ANTI JOIN kept_rows USING (page_id)
