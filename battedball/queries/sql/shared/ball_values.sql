-- One row per ball and numeric feature or flag.
SELECT ball_id, season, result AS outcome, feature, value
FROM (
    SELECT * REPLACE (
        inside_pitch::DOUBLE AS inside_pitch,
        high_pitch::DOUBLE AS high_pitch,
        low_pitch::DOUBLE AS low_pitch
    ) FROM {input}
) UNPIVOT INCLUDE NULLS (value FOR feature IN (
    COLUMNS(* EXCLUDE (ball_id, season, pitch_type, pitch_category, result, result_original))
))
