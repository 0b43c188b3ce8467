SELECT
    run_id,
    date_trunc('week', scored_at)::DATE AS week_start,
    count(*) AS prediction_count,
    count(true_code = predicted_code) AS judged_count,
    count(*) FILTER (true_code = predicted_code) AS correct_count,
    correct_count / nullif(judged_count, 0) AS accuracy
FROM (SELECT DISTINCT * EXCLUDE (probabilities) FROM prediction_log)
GROUP BY run_id, week_start
