SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place, place <= 13 AS is_numeric
FROM (SELECT [
    'pitch_velocity', 'perceived_velocity', 'spin_rate', 'vertical_release', 'horizontal_release',
    'extension', 'arm_angle', 'px', 'pz', 'bat_speed', 'swing_length', 'swing_efficiency_ratio',
    'speed_differential', 'pitch_type', 'inside_pitch', 'high_pitch', 'low_pitch', 'pitch_category'
] AS names)
