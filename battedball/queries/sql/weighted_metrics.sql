-- uses: class_scores
SELECT
    run_id,
    weighted_avg(p, support) AS weighted_precision,
    weighted_avg(r, support) AS weighted_recall,
    weighted_avg(f, support) AS weighted_f1
FROM class_scores
GROUP BY run_id
