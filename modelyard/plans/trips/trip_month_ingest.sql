-- Each month's rows before and after the duration filter, with statistics and warnings.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
raw AS (
    SELECT file_month, count(*) AS raw_rows FROM trips GROUP BY ALL
),
summary AS (
    SELECT file_month, count(*) AS n, avg(duration) AS avg_duration, median(duration) AS median_duration,
        count(duration) +
            count(vendor_id) + count(pickup_datetime) + count(dropoff_datetime) +
            count(store_and_fwd_flag) + count(rate_code) + count(pu_location_id) +
            count(do_location_id) + count(passenger_count) + count(trip_distance) +
            count(fare_amount) + count(tip_amount) + count(payment_type) +
            count(trip_type) AS filled_cells
    FROM kept
    GROUP BY ALL
)
SELECT file_month, raw_rows, coalesce(n, 0) AS kept_rows, avg_duration, median_duration,
    100 * (14 * n - filled_cells) / (14 * n) AS null_pct,
    kept_rows < 1000 AS low_volume, coalesce(null_pct > 10, false) AS high_nulls
FROM raw LEFT JOIN summary USING (file_month)
