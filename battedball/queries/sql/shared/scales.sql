-- uses: features
-- What preprocessing learns of each numeric feature.
SELECT
    feature,
    any_value(middle) AS middle,
    favg(coalesce(value, middle)) AS mean,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(coalesce(value, middle)) END AS spread
FROM {input}
JOIN (SELECT feature, median(value) AS middle FROM {input} GROUP BY feature) USING (feature)
WHERE middle IS NOT NULL AND feature IN (SELECT feature FROM features WHERE is_numeric)
GROUP BY feature
