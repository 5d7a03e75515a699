-- Null and out-of-range shares of each model input per hour.
WITH waiting AS (
    SELECT DISTINCT * FROM batch_inputs
),
cells AS (
    SELECT date_trunc('hour', modified_at) AS window_start,
        unnest(['pu_location_id', 'do_location_id', 'trip_distance']) AS feature,
        unnest([pu_location_id, do_location_id, trip_distance])::DOUBLE AS x
    FROM waiting
)
SELECT window_start, feature, count(*) AS row_count, 100 * (count(*) - count(x)) / count(*) AS null_pct,
    100 * count(*) FILTER (if(feature = 'trip_distance', x <= 0 OR x > 100, x < 1 OR x > 265)) / count(*)
        AS out_of_range_pct,
    null_pct > 10 AS high_nulls
FROM cells
GROUP BY window_start, feature
