-- The version and run that each alias points at.
WITH events AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS step
    FROM (SELECT DISTINCT * EXCLUDE (tags) FROM registry_events)
),
aliases AS (
    SELECT model_name, alias_name, arg_max(model_version, step) AS model_version,
        max(event_time) AS set_at, count(*) AS times_set
    FROM events
    WHERE event_type = 'alias' AND alias_name IS NOT NULL
    GROUP BY model_name, alias_name
)
SELECT aliases.*, run_id
FROM aliases LEFT JOIN (FROM events WHERE event_type = 'create') USING (model_name, model_version)
