-- uses: features, requests, ball_categories
WITH indicators AS (
    SELECT
        feature,
        category,
        (row_number() OVER (ORDER BY place, category) - 1)::INT AS indicator_index,
        'cat__' || feature || '_' || category AS indicator_name
    FROM (SELECT DISTINCT feature, category FROM ball_categories) JOIN features USING (feature)
)
SELECT *, (SELECT count(*) FROM indicators)::INT AS indicator_count
FROM (
    SELECT
        request_id,
        unnest(['pitch_type', 'inside_pitch', 'high_pitch', 'low_pitch', 'pitch_category'])
            AS feature,
        unnest([
            coalesce(pitch_type, 'missing'), if(inside_pitch, 'True', 'False'),
            if(high_pitch, 'True', 'False'), if(low_pitch, 'True', 'False'), pitch_category
        ]) AS category
    FROM requests
)
LEFT JOIN indicators USING (feature, category)
