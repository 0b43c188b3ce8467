-- uses: usable_rows
SELECT
    ball_id,
    coalesce(pitch_type, 'missing') AS pitch_type,
    if(COLUMNS('_pitch$'), 'True', 'False'),
    pitch_category
FROM usable_rows
