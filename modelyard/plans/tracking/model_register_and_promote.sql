-- All versions after each experiment's best run is registered and promoted.
WITH events AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS step
    FROM (SELECT DISTINCT * EXCLUDE (tags) FROM registry_events)
),
moves AS (
    SELECT model_name, model_version, step, if(event_type = 'create', 'None', stage) AS stage
    FROM events
    WHERE event_type = 'create' OR (event_type = 'stage' AND events.stage IS NOT NULL)
    QUALIFY step = max(step) OVER (PARTITION BY model_name, model_version)
),
versions AS (
    SELECT model_name, model_version, created.event_time AS created_at, created.step, created.run_id,
        if(EXISTS (
            FROM events later
            WHERE later.model_name = moves.model_name AND later.model_version <> moves.model_version
                AND later.event_type = 'stage' AND later.archive_existing AND later.stage = moves.stage
                AND later.step > moves.step
        ), 'Archived', moves.stage) AS stage
    FROM moves JOIN events created USING (model_name, model_version)
    WHERE created.event_type = 'create'
),
winners AS (
    SELECT experiment, run_id, metrics['rmse'] AS rmse
    FROM experiment_runs
    WHERE run_status = 'FINISHED' AND NOT isnan(metrics['rmse'])
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY rmse, start_time DESC, run_id) = 1
)
SELECT model_name, model_version, run_id,
    if(stage = 'Production' AND model_name IN (SELECT experiment FROM winners), 'Archived', stage) AS stage,
    false AS is_new, NULL::DOUBLE AS rmse
FROM versions
UNION ALL
SELECT experiment, (SELECT coalesce(max(model_version), 0) + 1 FROM versions WHERE model_name = experiment),
    run_id, 'Production', true, rmse
FROM winners
