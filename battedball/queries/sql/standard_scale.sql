-- uses: request_values, model_rows, ball_values, scales
SELECT *
FROM (
    SELECT request_id, feature, (coalesce(value, middle) - mean) / spread AS scaled
    FROM request_values LEFT JOIN scales USING (feature)
) PIVOT (any_value(scaled) FOR feature IN (
    pitch_velocity, perceived_velocity, spin_rate, vertical_release, horizontal_release, extension,
    arm_angle, px, pz, bat_speed, swing_length, swing_efficiency_ratio, speed_differential
))
