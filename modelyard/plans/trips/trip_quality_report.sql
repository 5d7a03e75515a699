-- Size, null, range and volume checks of each raw month.
WITH months AS (
    SELECT file_month, (file_month || '-01')::DATE AS first_day, count(*) AS n,
        count(vendor_id) + count(pickup_datetime) + count(dropoff_datetime) +
            count(store_and_fwd_flag) + count(rate_code) + count(pu_location_id) +
            count(do_location_id) + count(passenger_count) + count(trip_distance) +
            count(fare_amount) + count(tip_amount) + count(payment_type) +
            count(trip_type) AS filled_cells,
        count(*) FILTER (pu_location_id NOT BETWEEN 1 AND 265 OR do_location_id NOT BETWEEN 1 AND 265)
            AS bad_zones,
        count(*) FILTER (trip_distance <= 0 OR trip_distance > 100) AS bad_distances,
        count(*) FILTER ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 NOT BETWEEN 1 AND 60)
            AS bad_durations
    FROM trips
    GROUP BY file_month
)
SELECT m.file_month, m.n AS row_count, 100 * (13 * m.n - m.filled_cells) / (13 * m.n) AS null_pct,
    100 * m.bad_zones / m.n AS bad_zone_pct, 100 * m.bad_distances / m.n AS bad_distance_pct,
    100 * m.bad_durations / m.n AS bad_duration_pct, m.n / earlier.n AS volume_ratio,
    if(m.n < 1000, ['size'], []) || if(null_pct > 10, ['nulls'], [])
        || if(volume_ratio < 0.5, ['volume'], []) AS failed_checks,
    len(failed_checks) = 0 AS passed
FROM months m LEFT JOIN months earlier ON earlier.first_day = m.first_day - INTERVAL 1 MONTH
