-- uses: usable_rows
SELECT ball_id, result_original, result FROM usable_rows
