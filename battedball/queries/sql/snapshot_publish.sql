-- uses: usable_rows
SELECT
    dataset,
    snapshot_name,
    season,
    (year(day) - 2) || '-' || year(day) AS season_range,
    count(*) AS row_count,
    min(ball_id) AS min_ball_id,
    max(ball_id) AS max_ball_id
FROM (
    SELECT 'raw' AS dataset, ball_id FROM balls_in_play
    UNION ALL SELECT 'processed', ball_id FROM usable_rows
)
JOIN balls_in_play USING (ball_id)
JOIN (VALUES
    ('2024-10-02', DATE '2024-10-02'),
    ('2025-10-01', DATE '2025-10-01'),
    ('latest', DATE '2025-10-01')
) AS snapshots(snapshot_name, day) ON landed_at::DATE <= day AND year(day) - season BETWEEN 0 AND 2
GROUP BY ALL
