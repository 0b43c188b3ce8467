-- uses: ball_categories, model_rows, ball_values, before_2025, scales
SELECT
    ball_id,
    (dense_rank() OVER (ORDER BY place, category) - 1)::INT AS feature_index,
    if(is_numeric, 'num__' || feature, 'cat__' || feature || '_' || category) AS feature,
    feature_value
FROM (
    SELECT
        ball_id, feature, NULL AS category,
        (coalesce(value, middle) - mean) / spread AS feature_value
    FROM ball_values JOIN scales USING (feature)
    UNION ALL
    SELECT ball_id, feature, category, 1
    FROM ball_categories
    QUALIFY min(season) OVER (PARTITION BY feature, category) < 2025
)
JOIN features USING (feature)
