-- uses: stored, blanked, filled, cleaned, tracked, measured, processed
SELECT
    stored.season,
    CASE
        WHEN cleaned.ball_id IS NULL THEN 'empty_row'
        WHEN marked.ball_id IS NOT NULL THEN 'untracked'
        WHEN sized.ball_id IS NULL THEN 'missing_result'
        WHEN class_rows < 5 THEN 'rare_outcome'
        ELSE 'kept'
    END AS fate,
    coalesce(first_column, '') AS column_name,
    count(*) AS row_count
FROM stored
LEFT JOIN cleaned USING (ball_id)
LEFT JOIN (
    SELECT ball_id, min_by(name, list_position([
        'result', 'pitch_type', 'pitch_velocity', 'perceived_velocity', 'spin_rate',
        'vertical_release', 'horizontal_release', 'extension', 'arm_angle', 'px', 'pz', 'bat_speed',
        'swing_length', 'ev', 'adj_ev', 'launch_angle', 'hit_distance', 'xwoba'
    ], name)) AS first_column
    FROM cleaned UNPIVOT (cell FOR name IN (
        COLUMNS(* EXCLUDE (ball_id, season, rk, player, team, game_date, opponent, notes))
    ))
    WHERE cell = '--'
    GROUP BY ball_id
) AS marked USING (ball_id)
LEFT JOIN (
    SELECT ball_id, count(*) OVER (PARTITION BY result) AS class_rows FROM processed
) AS sized USING (ball_id)
GROUP BY ALL
