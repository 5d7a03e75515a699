-- Drift from the training month to all predictions, by a fitting test per input.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
samples AS (
    SELECT true AS trained_on, pu_location_id, do_location_id, trip_distance
    FROM kept
    WHERE file_month = '2025-01'
    UNION ALL
    SELECT false, pu_location_id, do_location_id, trip_distance FROM predictions
),
cells AS (
    SELECT trained_on,
        unnest(['pu_location_id', 'do_location_id', 'trip_distance']) AS feature,
        unnest([pu_location_id, do_location_id, trip_distance])::DOUBLE AS x
    FROM samples
),
paired AS (
    SELECT feature, x, count(x) FILTER (trained_on) AS r, count(x) FILTER (NOT trained_on) AS c
    FROM cells
    GROUP BY ALL
),
sized AS (
    SELECT *, sum(r) OVER compared AS n, sum(c) OVER compared AS m
    FROM paired
    WINDOW compared AS (PARTITION BY feature)
),
gaps AS (
    SELECT *, abs(sum(r) OVER up_to / nullif(n, 0) - sum(c) OVER up_to / nullif(m, 0)) AS gap
    FROM sized
    WINDOW up_to AS (PARTITION BY feature ORDER BY x)
),
distances AS (
    SELECT feature, n, m, max(gap) AS statistic,
        max(gap) * sqrt(n * m / nullif(n + m, 0)) AS scaled
    FROM gaps
    GROUP BY feature, n, m
),
ks AS (
    SELECT * EXCLUDE (scaled), CASE
        WHEN scaled < 0.1 THEN 1
        ELSE list_sum([2 * (-1) ^ (k - 1) * exp(-2 * (k * scaled) ^ 2) FOR k IN range(1, 200)])
    END AS tail
    FROM distances
),
tables AS (
    SELECT feature, n, m, count(x) AS categories,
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
),
tests AS (
    SELECT feature, 'ks' AS test, n, m, statistic, tail FROM ks WHERE feature = 'trip_distance'
    UNION ALL
    SELECT feature, 'chi_square', n, m, statistic, tail FROM chi_square WHERE feature <> 'trip_distance'
)
SELECT feature, test, n::BIGINT AS reference_rows, m::BIGINT AS current_rows,
    statistic, if(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS drifted
FROM tests
