-- The size of the store and the spread of its predictions.
SELECT count(*) AS total_predictions, count(DISTINCT batch_id) AS unique_batches,
    coalesce(list_sort(list(DISTINCT model_version)), []) AS model_versions,
    avg(predicted_duration_minutes) AS avg_duration, min(predicted_duration_minutes) AS min_duration,
    max(predicted_duration_minutes) AS max_duration, stddev_pop(predicted_duration_minutes) AS std_duration
FROM predictions
