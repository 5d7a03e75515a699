-- Predictions and batches per day.
SELECT prediction_timestamp::DATE AS prediction_date, count(*) AS total_predictions,
    count(DISTINCT batch_id) AS total_batches
FROM predictions
GROUP BY ALL
