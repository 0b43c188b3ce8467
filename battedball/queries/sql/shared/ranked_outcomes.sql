SELECT
    *,
    (row_number() OVER (PARTITION BY prediction_id ORDER BY probability DESC, class_code))::INT
        AS outcome_rank,
    round(probability::VARCHAR::DECIMAL(30, 25) * 100, 2)::DECIMAL(5, 2) || '%' AS percent_text
FROM (
    SELECT
        prediction_id,
        (generate_subscripts(class_names, 1) - 1)::INT AS class_code,
        unnest(class_names) AS outcome,
        unnest(probabilities) AS probability
    FROM (SELECT DISTINCT * FROM prediction_log) JOIN model_runs USING (run_id)
    WHERE len(probabilities) = len(class_names)
        AND list_count(class_names) = len(class_names)
        AND len(list_filter(probabilities, lambda p: p BETWEEN 0 AND 1)) = len(class_names)
)
