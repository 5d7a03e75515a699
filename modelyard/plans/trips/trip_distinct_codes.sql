-- The values of each code column in each month.
WITH cells AS (
    SELECT file_month,
        unnest(['trip_type', 'rate_code', 'payment_type', 'passenger_count']) AS column_name,
        unnest([trip_type, rate_code, payment_type, passenger_count])::DOUBLE AS x
    FROM trips
)
SELECT file_month, column_name, list_sort(list_distinct(list(x))) AS codes, bool_or(x IS NULL) AS has_null
FROM cells
GROUP BY ALL
