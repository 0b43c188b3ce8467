-- uses: request_values
SELECT
    request_id,
    feature AS input_name,
    CASE WHEN value < low THEN 'below_range' WHEN value > high THEN 'above_range' ELSE 'missing' END
        AS problem,
    value AS bad_value
FROM request_values
JOIN (VALUES
    ('pitch_velocity', 70, 105), ('perceived_velocity', 70, 105), ('spin_rate', 1000, 3500),
    ('vertical_release', 3, 7), ('horizontal_release', -3, 3), ('extension', 5, 8),
    ('arm_angle', 0, 90), ('px', -2, 2), ('pz', 0.5, 5), ('bat_speed', 60, 95),
    ('swing_length', 4, 10)
) AS ranges(feature, low, high) USING (feature)
WHERE value IS NULL OR value NOT BETWEEN low AND high
UNION ALL
SELECT request_id, 'pitch_type', if(pitch_type IS NULL, 'missing', 'not_offered'), NULL
FROM requests
WHERE pitch_type IS NULL OR pitch_type NOT IN (
    '4-Seam Fastball', '2-Seam Fastball', 'Cutter', 'Sinker', 'Slider', 'Curveball', 'Changeup',
    'Sweeper', 'Split-Finger'
)
