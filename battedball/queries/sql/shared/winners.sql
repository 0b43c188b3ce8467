SELECT
    experiment_id,
    run_id,
    stage,
    model_name,
    accuracy,
    params_json,
    count(*) OVER (PARTITION BY experiment_id) AS candidate_count,
    run_count - candidate_count AS skipped_count,
    lead(accuracy) OVER ranking AS runner_up_accuracy
FROM (SELECT *, count(*) OVER (PARTITION BY experiment_id) AS run_count FROM model_runs)
WHERE run_status = 'finished' AND isfinite(accuracy)
WINDOW ranking AS (PARTITION BY experiment_id ORDER BY accuracy DESC, candidate_no, run_id)
QUALIFY row_number() OVER ranking = 1
