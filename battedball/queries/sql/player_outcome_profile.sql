-- uses: usable_rows, ball_values
SELECT
    player,
    outcome,
    feature,
    count(value) AS value_count,
    favg(value) AS mean_value,
    median(value) AS median_value,
    stddev_samp(value) AS std_value,
    any_value(overall_mean) AS overall_mean
FROM ball_values
JOIN blanked USING (ball_id)
JOIN (SELECT outcome, feature, favg(value) AS overall_mean FROM ball_values GROUP BY ALL)
    USING (outcome, feature)
WHERE player <> '--'
    AND feature IN ('bat_speed', 'swing_length', 'swing_efficiency_ratio', 'speed_differential')
GROUP BY player, outcome, feature
