-- uses: class_scores, code_names
SELECT
    run_id, code::VARCHAR AS row_name, name AS class_name,
    p AS precision_score, r AS recall_score, f AS f1_score, support::DOUBLE AS support
FROM class_scores JOIN code_names USING (run_id, code)
UNION ALL
SELECT run_id, 'macro avg', NULL, avg(p), avg(r), avg(f), sum(support)
FROM class_scores
GROUP BY run_id
UNION ALL
SELECT
    run_id, 'weighted avg', NULL,
    weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support), sum(support)
FROM class_scores
GROUP BY run_id
UNION ALL
SELECT
    run_id, 'accuracy', NULL,
    avg((true_code = predicted_code)::INT) AS share, share, share, share
FROM judged
GROUP BY run_id
