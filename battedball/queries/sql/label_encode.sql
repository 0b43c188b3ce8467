-- uses: usable_rows
SELECT
    result AS outcome,
    count(*) AS row_count,
    row_count < 5 AS is_rare,
    CASE WHEN NOT is_rare THEN row_number() OVER (PARTITION BY is_rare ORDER BY result) - 1 END::INT
        AS label_code
FROM usable_rows
GROUP BY result
