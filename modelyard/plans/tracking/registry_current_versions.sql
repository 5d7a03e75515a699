-- Every version with its final stage and its training run.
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
)
SELECT model_name, model_version, created_at, stage,
    step = max(step) OVER (PARTITION BY model_name) AS is_latest,
    run_id, experiment, if(isnan(metrics['rmse']), NULL, metrics['rmse']) AS rmse
FROM versions LEFT JOIN experiment_runs USING (run_id)
