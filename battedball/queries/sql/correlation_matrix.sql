-- uses: features, usable_rows, ball_values
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS pair_count, correlation
FROM features AS a
JOIN features AS b ON a.is_numeric AND a.place > b.place
LEFT JOIN (
    SELECT
        x.feature AS x_feature,
        y.feature AS y_feature,
        count(*) AS n,
        CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
            THEN corr(x.value, y.value) END AS correlation
    FROM ball_values AS x JOIN ball_values AS y USING (ball_id)
    WHERE x.value IS NOT NULL AND y.value IS NOT NULL
    GROUP BY x_feature, y_feature
) ON x_feature = a.feature AND y_feature = b.feature
