-- uses: usable_rows
SELECT ball_id, pitch_type, pitch_category FROM usable_rows
