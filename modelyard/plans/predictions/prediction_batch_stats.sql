-- The size and the spread of each batch.
SELECT batch_id, count(*) AS prediction_count, max(prediction_timestamp) AS saved_at,
    avg(predicted_duration_minutes) AS avg_duration, min(predicted_duration_minutes) AS min_duration,
    max(predicted_duration_minutes) AS max_duration, stddev_pop(predicted_duration_minutes) AS std_duration
FROM predictions
GROUP BY ALL
