-- uses: usable_rows
SELECT ball_id, bat_speed, pitch_velocity, speed_differential FROM usable_rows
