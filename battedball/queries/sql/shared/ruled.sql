-- The prediction of the fixed rule.
SELECT *, CASE
    WHEN pitch_velocity > 95 AND inside_pitch AND swing_length > 7 THEN 'Home Run'
    WHEN bat_speed > 80 AND swing_efficiency_ratio > 12 THEN 'Extra-Base Hit'
    WHEN bat_speed > 75 AND NOT high_pitch AND NOT low_pitch THEN 'Single'
    ELSE 'Out'
END AS predicted
FROM {input}
