-- uses: requests
SELECT request_id, feature, value
FROM requests UNPIVOT INCLUDE NULLS (value FOR feature IN (
    COLUMNS(* EXCLUDE (request_id, pitch_type, inside_pitch, high_pitch, low_pitch, pitch_category))
))
