-- uses: judged
SELECT run_id, count(*) AS prediction_count, avg((true_code = predicted_code)::INT) AS accuracy
FROM judged
GROUP BY run_id
