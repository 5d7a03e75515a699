-- The rank of each scored trial, and its study's best score up to it.
WITH trials AS (
    SELECT run_id, parent_run_id AS study_id, params,
        if(regexp_full_match(tags['trial_number'], '\s*[+-]?\d+\s*'),
           try_cast(tags['trial_number'] AS INT), NULL) AS trial_number,
        if(run_status = 'FINISHED', if(isnan(metrics['rmse']), NULL, metrics['rmse']), NULL) AS rmse
    FROM experiment_runs
    WHERE parent_run_id IS NOT NULL
)
SELECT run_id, study_id, trial_number, rmse,
    row_number() OVER (PARTITION BY study_id ORDER BY rmse, trial_number NULLS LAST, run_id)::INT AS rank,
    rank = 1 AS is_best,
    min(rmse) OVER (PARTITION BY study_id ORDER BY trial_number NULLS LAST, run_id) AS best_so_far
FROM trials
WHERE rmse IS NOT NULL
