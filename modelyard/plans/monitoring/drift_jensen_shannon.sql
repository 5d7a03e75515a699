-- The Jensen-Shannon divergence of each month from the training month.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
cells AS (
    SELECT file_month, unnest(['route', 'pu_location_id', 'do_location_id', 'duration']) AS feature,
        unnest([pu_location_id || '_' || do_location_id, pu_location_id::VARCHAR, do_location_id::VARCHAR,
                floor(duration)::VARCHAR]) AS x
    FROM kept
),
paired AS (
    SELECT months.file_month, feature, x, count(x) FILTER (cells.file_month = '2025-01') AS r,
        count(x) FILTER (cells.file_month <> '2025-01') AS c
    FROM (SELECT DISTINCT file_month FROM kept WHERE file_month <> '2025-01') months
    JOIN cells ON cells.file_month IN (months.file_month, '2025-01')
    GROUP BY ALL
),
sized AS (
    SELECT *, sum(r) OVER compared AS n, sum(c) OVER compared AS m
    FROM paired
    WINDOW compared AS (PARTITION BY file_month, feature)
)
SELECT file_month, feature, count(x) AS categories,
    sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0))
        FILTER (n > 0 AND m > 0) / 2 AS divergence
FROM (SELECT *, r / nullif(n, 0) AS p, c / nullif(m, 0) AS q FROM sized)
GROUP BY ALL
