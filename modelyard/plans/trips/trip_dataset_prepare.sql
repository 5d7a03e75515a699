-- The kept trips without their times and vendor.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
)
SELECT * EXCLUDE (vendor_id, pickup_datetime, dropoff_datetime) FROM kept
