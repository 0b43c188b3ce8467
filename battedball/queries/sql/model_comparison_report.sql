-- uses: class_scores
SELECT
    run_id,
    experiment_id,
    model_name,
    scores.* EXCLUDE (run_id),
    row_number() OVER (
        PARTITION BY experiment_id ORDER BY scores.accuracy DESC, candidate_no, run_id
    ) = 1 AS is_best
FROM (
    SELECT
        run_id,
        sum(support)::BIGINT AS prediction_count,
        sum(correct) / sum(support) AS accuracy,
        weighted_avg(p, support) AS weighted_precision,
        weighted_avg(r, support) AS weighted_recall,
        weighted_avg(f, support) AS weighted_f1
    FROM class_scores
    GROUP BY run_id
) AS scores
JOIN model_runs USING (run_id)
