-- The scored routes that the training month lacks.
WITH usable AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL
)
SELECT pu_location_id, do_location_id, count(*) AS prediction_count
FROM predictions ANTI JOIN (FROM usable WHERE file_month = '2025-01') USING (pu_location_id, do_location_id)
GROUP BY ALL
