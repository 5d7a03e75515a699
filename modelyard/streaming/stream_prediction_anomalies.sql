-- Predictions more than three standard deviations above the training month's mean duration.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
limits AS (
    SELECT avg(duration) AS mean, avg(duration) + 3 * stddev_pop(duration) AS upper_limit
    FROM kept
    WHERE file_month = '2025-01'
)
SELECT prediction_id, batch_id, prediction_timestamp, predicted_duration_minutes, upper_limit,
    round(100 * (predicted_duration_minutes - mean) / mean, 2) AS deviation_pct
FROM predictions JOIN limits ON predicted_duration_minutes > upper_limit
