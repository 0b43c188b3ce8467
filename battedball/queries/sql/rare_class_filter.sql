-- uses: model_rows
SELECT ball_id, season, result FROM model_rows
