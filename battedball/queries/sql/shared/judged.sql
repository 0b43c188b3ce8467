-- The distinct predictions whose true and predicted classes are both known.
SELECT DISTINCT prediction_id, run_id, true_code, predicted_code
FROM prediction_log
WHERE true_code IS NOT NULL AND predicted_code IS NOT NULL
