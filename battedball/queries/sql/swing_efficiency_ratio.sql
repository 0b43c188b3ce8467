-- uses: usable_rows
SELECT ball_id, bat_speed, swing_length, swing_efficiency_ratio FROM usable_rows
