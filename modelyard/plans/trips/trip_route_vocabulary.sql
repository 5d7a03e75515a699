-- Each month's route features and distance, numbered in code point order.
WITH usable AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL
),
features AS (
    SELECT file_month, 'PU_DO=' || pu_location_id || '_' || do_location_id AS feature FROM usable
    UNION ALL
    SELECT file_month, 'trip_distance' FROM usable
)
SELECT file_month, feature,
    (row_number() OVER (PARTITION BY file_month ORDER BY feature) - 1)::INT AS feature_index,
    count(*) AS trip_count
FROM features
GROUP BY file_month, feature
