-- uses: categories
SELECT
    * EXCLUDE (pitch_type),
    CASE WHEN isfinite(bat_speed / nullif(swing_length, 0)) THEN bat_speed / swing_length END
        AS swing_efficiency_ratio,
    CASE WHEN isfinite(bat_speed - pitch_velocity) THEN bat_speed - pitch_velocity END
        AS speed_differential,
    pitch_type,
    coalesce(px < 0, false) AS inside_pitch,
    coalesce(pz > 3.2, false) AS high_pitch,
    coalesce(pz < 2, false) AS low_pitch,
    coalesce((SELECT category FROM categories WHERE listed = pitch_type), 'Other') AS pitch_category
FROM (
    SELECT DISTINCT
        request_id,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (request_id, requested_at, pitch_type)))
            THEN COLUMNS(* EXCLUDE (request_id, requested_at, pitch_type)) END,
        CASE WHEN regexp_matches(pitch_type, '[^\t-\r\x85\pZ]') THEN pitch_type END AS pitch_type
    FROM swing_requests
)
