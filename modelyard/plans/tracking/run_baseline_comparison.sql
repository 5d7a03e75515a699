-- The metrics of each experiment's last run beside those of its previous and its first.
WITH cells AS (
    SELECT experiment, run_id, start_time, metric, if(isnan(metrics[metric]), NULL, metrics[metric]) AS x
    FROM (SELECT *, unnest(['rmse', 'mae', 'r2', 'accuracy', 'f1_macro']) AS metric FROM experiment_runs)
    WHERE run_status = 'FINISHED' AND parent_run_id IS NULL
),
compared AS (
    SELECT experiment, metric, run_id AS current_run_id, x AS current_value,
        lag(x) OVER history AS previous_value, first_value(x) OVER history AS baseline_value
    FROM cells
    WINDOW history AS (PARTITION BY experiment, metric ORDER BY start_time, run_id)
    QUALIFY lead(run_id) OVER history IS NULL AND row_number() OVER history > 1
)
SELECT *, 100 * if(metric IN ('rmse', 'mae'), -1, 1) * (current_value - baseline_value)
    / nullif(abs(baseline_value), 0) AS improvement_pct
FROM compared
WHERE current_value IS NOT NULL
