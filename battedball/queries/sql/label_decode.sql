-- uses: code_names
SELECT DISTINCT
    prediction_id,
    log.run_id,
    p.name AS predicted_name,
    t.name AS true_name,
    replace(lower(p.name), ' ', '-') AS predicted_slug
FROM prediction_log AS log
LEFT JOIN code_names AS p ON p.run_id = log.run_id AND p.code = predicted_code
LEFT JOIN code_names AS t ON t.run_id = log.run_id AND t.code = true_code
