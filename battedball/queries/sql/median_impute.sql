-- uses: request_values, model_rows, ball_values, scales
SELECT * EXCLUDE (filled_count), filled_count
FROM (
    SELECT
        request_id,
        feature,
        CASE WHEN middle IS NOT NULL THEN coalesce(value, middle) END AS filled,
        (count(middle) FILTER (value IS NULL) OVER (PARTITION BY request_id))::INT AS filled_count
    FROM request_values LEFT JOIN scales USING (feature)
) PIVOT (any_value(filled) FOR feature IN (
    pitch_velocity, perceived_velocity, spin_rate, vertical_release, horizontal_release, extension,
    arm_angle, px, pz, bat_speed, swing_length, swing_efficiency_ratio, speed_differential
))
