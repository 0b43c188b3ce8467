-- uses: stored, kept_rows, newest_fetch, named
SELECT 'page' AS origin, page_id AS source_id, * EXCLUDE (page_id, snapshot_date) FROM named
UNION ALL
SELECT 'stored', ball_id, 0, * EXCLUDE (ball_id) FROM stored ANTI JOIN named USING (season)
