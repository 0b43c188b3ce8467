-- uses: model_rows, ruled
SELECT
    season,
    count(*) AS ball_count,
    avg((predicted = result)::INT) AS rule_accuracy,
    first(result ORDER BY outcome_rows DESC, result) AS majority_outcome,
    max(outcome_rows) / ball_count AS majority_accuracy,
    1 / (SELECT count(DISTINCT result) FROM model_rows) AS uniform_accuracy
FROM (SELECT *, count(*) OVER (PARTITION BY season, result) AS outcome_rows FROM ruled)
GROUP BY season
