-- Each experiment's five best runs by each of three metrics.
WITH candidates AS (
    SELECT *, if(isnan(metrics[order_by]), NULL, metrics[order_by]) AS score
    FROM (SELECT *, unnest(['rmse', 'accuracy', 'f1_macro']) AS order_by FROM experiment_runs)
)
SELECT experiment, order_by,
    row_number() OVER (
        PARTITION BY experiment, order_by
        ORDER BY if(order_by = 'rmse', score, -score), start_time DESC, run_id
    )::INT AS rank,
    run_id, run_status,
    if(isnan(metrics['rmse']), NULL, metrics['rmse']) AS rmse,
    if(isnan(metrics['mae']), NULL, metrics['mae']) AS mae,
    if(isnan(metrics['r2']), NULL, metrics['r2']) AS r2,
    if(isnan(metrics['accuracy']), NULL, metrics['accuracy']) AS accuracy,
    if(isnan(metrics['f1_macro']), NULL, metrics['f1_macro']) AS f1_macro,
    tags['model_family'] AS model_family, params['max_depth'] AS max_depth
FROM candidates
WHERE score IS NOT NULL
QUALIFY rank <= 5
