-- The name of every code that a run has logged.
SELECT run_id, code, coalesce(
    CASE WHEN code >= 0 THEN class_names[code::BIGINT + 1] END,
    'Unknown Outcome (Class ' || code || ')'
) AS name
FROM (SELECT DISTINCT run_id, unnest([true_code, predicted_code]) AS code FROM prediction_log)
LEFT JOIN model_runs USING (run_id)
