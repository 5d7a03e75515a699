-- The Kolmogorov-Smirnov test of each month against the training month.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
cells AS (
    SELECT file_month,
        unnest(['trip_distance', 'pu_location_id', 'do_location_id', 'duration']) AS feature,
        unnest([trip_distance, pu_location_id, do_location_id, duration])::DOUBLE AS x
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
gaps AS (
    SELECT *, abs(sum(r) OVER up_to / nullif(n, 0) - sum(c) OVER up_to / nullif(m, 0)) AS gap
    FROM sized
    WINDOW up_to AS (PARTITION BY file_month, feature ORDER BY x)
),
distances AS (
    SELECT file_month, feature, n, m, max(gap) AS statistic,
        max(gap) * sqrt(n * m / nullif(n + m, 0)) AS scaled
    FROM gaps
    GROUP BY file_month, feature, n, m
),
ks AS (
    SELECT * EXCLUDE (scaled), CASE
        WHEN scaled < 0.1 THEN 1
        ELSE list_sum([2 * (-1) ^ (k - 1) * exp(-2 * (k * scaled) ^ 2) FOR k IN range(1, 200)])
    END AS tail
    FROM distances
)
SELECT file_month, feature, n::BIGINT AS reference_rows, m::BIGINT AS current_rows,
    statistic, if(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS drifted
FROM ks
