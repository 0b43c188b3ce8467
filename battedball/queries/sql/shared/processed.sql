-- uses: categories
-- The 18 features of measured rows.
SELECT
    * EXCLUDE (pitch_type, result, result_original),
    CASE WHEN isfinite(bat_speed / nullif(swing_length, 0)) THEN bat_speed / swing_length END
        AS swing_efficiency_ratio,
    CASE WHEN isfinite(bat_speed - pitch_velocity) THEN bat_speed - pitch_velocity END
        AS speed_differential,
    pitch_type,
    coalesce(px < 0, false) AS inside_pitch,
    coalesce(pz > 3.2, false) AS high_pitch,
    coalesce(pz < 2, false) AS low_pitch,
    coalesce((SELECT category FROM categories WHERE listed = pitch_type), 'Other')
        AS pitch_category,
    result,
    result_original
FROM (
    SELECT
        COLUMNS('^(.*_id|row_no|export_.*|snapshot_date|season|pitch_type|result.*)$'),
        nullif(nullif(
            COLUMNS('_(velocity|release|rate|speed|length)$|^(extension|arm_angle|px|pz)$'),
            'inf'), '-inf')
    FROM {input}
)
