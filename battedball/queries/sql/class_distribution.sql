-- uses: usable_rows
SELECT
    label_level,
    result AS label_name,
    count(*) AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY label_level) AS row_share,
    (row_number() OVER (PARTITION BY label_level ORDER BY row_count DESC, result))::INT AS size_rank
FROM (
    SELECT 'raw' AS label_level, result FROM blanked WHERE result IS NOT NULL
    UNION ALL SELECT 'grouped', result FROM usable_rows
)
GROUP BY label_level, result
