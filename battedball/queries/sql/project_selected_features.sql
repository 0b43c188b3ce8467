-- uses: selections, usable_rows
SELECT
    ball_id,
    CASE WHEN list_contains(
        kept, alias(COLUMNS(* EXCLUDE (ball_id, season, result, result_original, kept)))
    ) THEN COLUMNS(* EXCLUDE (ball_id, season, result, result_original, kept)) END,
    result,
    len(kept)::INT AS feature_count
FROM (
    SELECT *, (
        SELECT list(feature) FROM selections WHERE workspace_id = (
            SELECT workspace_id FROM artifact_files
            ORDER BY modified_at DESC, artifact_id DESC LIMIT 1
        )
    ) AS kept
    FROM usable_rows
)
