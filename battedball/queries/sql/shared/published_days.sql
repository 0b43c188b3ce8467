-- The recent seasons as they stood on each of the two published dates.
SELECT * EXCLUDE (landed_at) FROM balls_in_play
JOIN (VALUES (DATE '2024-10-02'), (DATE '2025-10-01')) AS days(snapshot_date)
    ON landed_at::DATE <= snapshot_date AND year(snapshot_date) - season BETWEEN 0 AND 2
