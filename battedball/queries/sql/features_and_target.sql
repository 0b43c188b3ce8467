-- uses: model_rows
SELECT
    * EXCLUDE (season, result, result_original),
    (dense_rank() OVER (ORDER BY result) - 1)::INT AS label_code
FROM model_rows
