-- uses: model_rows
SELECT
    ball_id,
    result AS outcome,
    count(*) OVER () / (count(DISTINCT result) OVER () * count(*) OVER (PARTITION BY result))
        AS weight
FROM model_rows
