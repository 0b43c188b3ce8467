-- uses: usable_rows, ball_values
SELECT
    outcome,
    feature,
    count(value) AS value_count,
    favg(value) AS mean_value,
    median(value) AS median_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM ball_values
GROUP BY outcome, feature
