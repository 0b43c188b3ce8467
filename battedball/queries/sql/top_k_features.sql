SELECT
    run_id,
    (row_number() OVER (PARTITION BY run_id, kind ORDER BY importance DESC, feature))::INT
        AS importance_rank,
    kind,
    feature,
    importance
FROM importance_reports
WHERE isfinite(importance) AND kind IN ('builtin', 'permutation')
QUALIFY importance_rank <= 10 AND kind = min(kind) OVER (PARTITION BY run_id)
