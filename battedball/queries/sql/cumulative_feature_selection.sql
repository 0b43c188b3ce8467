SELECT * EXCLUDE (total, is_within), CASE
    WHEN bool_or(is_within) OVER (PARTITION BY run_id, kind) THEN is_within
    ELSE importance_rank = 1
END AS selected
FROM (
    SELECT
        run_id,
        kind,
        feature,
        (row_number() OVER ranking)::INT AS importance_rank,
        sum(importance) OVER (PARTITION BY run_id, kind) AS total,
        CASE WHEN total > 1e-12 THEN sum(importance) OVER ranking / total END AS running_share,
        round(running_share, 9) <= 0.9 AS is_within
    FROM importance_reports
    WHERE isfinite(importance)
    WINDOW ranking AS (PARTITION BY run_id, kind ORDER BY importance DESC, feature)
)
