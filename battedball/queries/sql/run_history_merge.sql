WITH winning AS (
    SELECT
        run_id,
        field_name,
        field_value,
        logged_at,
        CASE WHEN isfinite(try_cast(field_value AS DOUBLE)) AND regexp_full_match(
            field_value, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'
        ) THEN try_cast(field_value AS DOUBLE) END AS metric
    FROM tracking_calls LEFT JOIN model_runs USING (run_id)
    WHERE updated_at IS NULL OR logged_at > updated_at
    QUALIFY row_number() OVER (
        PARTITION BY run_id, field_name ORDER BY logged_at DESC, call_id DESC
    ) = 1
),
logged AS (
    SELECT
        run_id,
        max(logged_at) AS logged_at,
        map_from_entries(list((field_name, field_value))) AS texts,
        map_from_entries(list((field_name, metric))) AS metrics
    FROM winning
    GROUP BY run_id
)
SELECT
    run_id,
    experiment_id,
    if(map_contains(texts, 'model_name'), texts['model_name'], model_name) AS model_name,
    if(map_contains(texts, 'run_status'), texts['run_status'], run_status) AS run_status,
    CASE
        WHEN map_contains(texts, 'accuracy') THEN metrics['accuracy']
        WHEN isfinite(accuracy) THEN accuracy
    END AS accuracy,
    metrics['precision'] AS precision_score,
    metrics['recall'] AS recall_score,
    metrics['f1'] AS f1_score,
    greatest(updated_at, logged_at) AS updated_at,
    CASE
        WHEN experiment_id IS NULL THEN 'inserted'
        WHEN logged_at IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM model_runs FULL JOIN logged USING (run_id)
