-- uses: published_days, blanked, filled, cleaned, tracked, measured, processed
SELECT snapshot_name, processed.* EXCLUDE (snapshot_date, season), clean_rows
FROM processed
JOIN (SELECT snapshot_date, count(*) AS clean_rows FROM cleaned GROUP BY ALL) USING (snapshot_date)
JOIN (VALUES
    ('2024-10-02', DATE '2024-10-02'),
    ('2025-10-01', DATE '2025-10-01'),
    ('latest', DATE '2025-10-01')
) AS snapshots(snapshot_name, snapshot_date) USING (snapshot_date)
