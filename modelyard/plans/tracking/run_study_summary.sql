-- Each study's trial counts, best trial and five best runs.
WITH trials AS (
    SELECT run_id, parent_run_id AS study_id, params,
        if(regexp_full_match(tags['trial_number'], '\s*[+-]?\d+\s*'),
           try_cast(tags['trial_number'] AS INT), NULL) AS trial_number,
        if(run_status = 'FINISHED', if(isnan(metrics['rmse']), NULL, metrics['rmse']), NULL) AS rmse
    FROM experiment_runs
    WHERE parent_run_id IS NOT NULL
),
ranked AS (
    SELECT *, list_sort([entry.key || '=' || entry.value FOR entry IN map_entries(params)]) AS settings,
        CASE WHEN rmse IS NOT NULL THEN row_number() OVER (
            PARTITION BY study_id ORDER BY rmse NULLS LAST, trial_number NULLS LAST, run_id
        ) END AS rank
    FROM trials
)
SELECT study_id, count(*) AS trial_count, count(rmse) AS scored_count, min(rmse) AS best_rmse,
    first(trial_number) FILTER (rank = 1) AS best_trial_number,
    first(settings) FILTER (rank = 1) AS best_params,
    coalesce(list(run_id ORDER BY rank) FILTER (rank <= 5), []) AS top_run_ids
FROM ranked
GROUP BY study_id
