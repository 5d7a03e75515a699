-- Each distinct report that was made within a day of its prediction.
SELECT DISTINCT prediction_id, reported_at, actual_duration_minutes, model_version, prediction_timestamp,
    predicted_duration_minutes, actual_duration_minutes - predicted_duration_minutes AS error
FROM trip_actuals JOIN predictions USING (prediction_id)
WHERE actual_duration_minutes IS NOT NULL
    AND reported_at BETWEEN prediction_timestamp AND prediction_timestamp + INTERVAL 24 HOURS
