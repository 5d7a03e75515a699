-- Predictions, batches and the mean prediction of each hour.
SELECT date_trunc('hour', prediction_timestamp) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS total_predictions, count(DISTINCT batch_id) AS total_batches,
    avg(predicted_duration_minutes) AS avg_duration
FROM predictions
GROUP BY window_start
