-- Each served version with its registration and its training run.
WITH created AS (
    SELECT DISTINCT model_name, model_version::VARCHAR AS model_version, run_id AS registry_run_id, event_id
    FROM registry_events
    WHERE event_type = 'create'
)
SELECT model_name, model_version, count(*) AS prediction_count, count(DISTINCT batch_id) AS batch_count,
    event_id IS NOT NULL AS registered, registry_run_id,
    count(*) FILTER (predictions.run_id = registry_run_id) AS traced_count,
    experiment, if(isnan(metrics['rmse']), NULL, metrics['rmse']) AS training_rmse
FROM predictions
LEFT JOIN created USING (model_name, model_version)
LEFT JOIN experiment_runs ON experiment_runs.run_id = registry_run_id
GROUP BY ALL
