-- uses: model_rows
SELECT
    ball_id,
    season,
    unnest(['pitch_type', 'inside_pitch', 'high_pitch', 'low_pitch', 'pitch_category']) AS feature,
    unnest([
        coalesce(pitch_type, 'missing'), if(inside_pitch, 'True', 'False'),
        if(high_pitch, 'True', 'False'), if(low_pitch, 'True', 'False'), pitch_category
    ]) AS category
FROM model_rows
