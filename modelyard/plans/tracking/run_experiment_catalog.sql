-- The size and activity of each experiment.
SELECT experiment, count(*) AS run_count, count(*) FILTER (run_status = 'FINISHED') AS finished_count,
    count(*) FILTER (run_status IN ('FAILED', 'KILLED')) AS aborted_count,
    count(parent_run_id) AS trial_count, count(DISTINCT parent_run_id) AS study_count,
    min(start_time) AS first_started, max(start_time) AS last_started
FROM experiment_runs
GROUP BY ALL
