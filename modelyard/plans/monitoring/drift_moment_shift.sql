-- Means and standard deviations of each month beside the training month's.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
cells AS (
    SELECT file_month,
        unnest(['trip_distance', 'duration', 'fare_amount']) AS feature,
        unnest([trip_distance, duration, fare_amount])::DOUBLE AS x
    FROM kept
),
moments AS (
    SELECT file_month, feature, avg(x) AS mean, stddev_samp(x) AS std FROM cells GROUP BY ALL
)
SELECT c.file_month, c.feature, r.mean AS reference_mean, c.mean AS current_mean, r.std AS reference_std,
    c.std AS current_std, 100 * (c.mean - r.mean) / nullif(r.mean, 0) AS mean_shift_pct
FROM moments c LEFT JOIN moments r ON r.feature = c.feature AND r.file_month = '2025-01'
WHERE c.file_month <> '2025-01'
