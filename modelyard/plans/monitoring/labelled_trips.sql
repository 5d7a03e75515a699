WITH winners AS (
    SELECT prediction_id, actual_duration_minutes AS duration
    FROM trip_actuals
    WHERE actual_duration_minutes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY reported_at DESC, duration DESC) = 1
)
SELECT prediction_id, prediction_timestamp, pu_location_id, do_location_id, trip_distance, duration,
       duration - predicted_duration_minutes AS error
FROM predictions JOIN winners USING (prediction_id)
WHERE duration BETWEEN 1 AND 60
