-- uses: outcomes
-- The rows that have a result, with the measurements as numbers and the result as an outcome.
SELECT
    COLUMNS('^(.*_id|row_no|export_.*|snapshot_date|season)$'),
    try_cast(regexp_extract(
        COLUMNS('_(velocity|release|rate|speed|length)$|^(extension|arm_angle|px|pz)$'),
        '^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$', 1
    ) AS DOUBLE),
    pitch_type,
    coalesce((SELECT outcome FROM outcomes WHERE listed = result), result) AS result,
    {input}.result AS result_original
FROM {input}
WHERE {input}.result IS NOT NULL
