-- The chi-square test of each month against the training month.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
cells AS (
    SELECT file_month,
        unnest(['pu_location_id', 'do_location_id', 'payment_type', 'trip_type']) AS feature,
        unnest([pu_location_id, do_location_id, payment_type, trip_type])::DOUBLE AS x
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
),
tables AS (
    SELECT file_month, feature, n, m, count(x) AS categories,
        sum((r - (r + c) * n / (n + m)) ^ 2 / ((r + c) * n / (n + m))
            + (c - (r + c) * m / (n + m)) ^ 2 / ((r + c) * m / (n + m)))
            FILTER (x IS NOT NULL AND n > 0 AND m > 0) AS statistic
    FROM sized
    GROUP BY ALL
),
chi_square AS (
    -- One minus the series of the lower incomplete gamma function.
    SELECT * EXCLUDE (a, half), CASE
        WHEN half = 0 THEN 1
        ELSE 1 - list_sum([
            exp((a + k) * ln(half) - half - lgamma(a + k + 1)) FOR k IN range((2 * half + 200)::BIGINT)
        ])
    END AS tail
    FROM (SELECT *, (categories - 1) / 2 AS a, statistic / 2 AS half FROM tables)
)
SELECT file_month, feature, categories, statistic, if(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS drifted
FROM chi_square
