-- uses: usable_rows
SELECT ball_id, px, pz, inside_pitch, high_pitch, low_pitch FROM usable_rows
