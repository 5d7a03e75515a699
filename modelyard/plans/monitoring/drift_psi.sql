-- The population stability index of each month over the training month's deciles.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
cells AS (
    SELECT file_month,
        unnest(['trip_distance', 'duration', 'fare_amount']) AS feature,
        unnest([trip_distance, duration, fare_amount])::DOUBLE AS x
    FROM kept
),
ranked AS (
    SELECT feature, x, count(*) OVER (PARTITION BY feature ORDER BY x) AS covered,
        count(*) OVER (PARTITION BY feature) AS n
    FROM cells
    WHERE file_month = '2025-01' AND x IS NOT NULL
),
deciles AS (
    SELECT feature, list(edge) AS edges
    FROM (SELECT feature, min(x) AS edge FROM ranked JOIN range(1, 10) tenths(k) ON 10 * covered >= k * n
          GROUP BY feature, k)
    GROUP BY feature
),
placed AS (
    SELECT file_month, feature, count(x) AS n,
        list(len([edge FOR edge IN edges IF edge < x])) FILTER (x IS NOT NULL) AS bins
    FROM cells LEFT JOIN deciles USING (feature)
    GROUP BY ALL
),
binned AS (
    SELECT file_month, feature, n, [len([b FOR b IN bins IF b = k]) FOR k IN range(10)] AS counts FROM placed
)
SELECT c.file_month, c.feature, if(r.n > 0 AND c.n > 0, r.counts, NULL) AS reference_counts,
    if(r.n > 0 AND c.n > 0, c.counts, NULL) AS current_counts,
    CASE WHEN r.n > 0 AND c.n > 0 THEN list_sum([
        (share[2] - share[1]) * ln(share[2] / share[1])
        FOR share IN [
            [greatest(r.counts[k] / r.n, 1e-4), greatest(c.counts[k] / c.n, 1e-4)] FOR k IN range(1, 11)
        ]
    ]) END AS psi
FROM binned c LEFT JOIN binned r ON r.feature = c.feature AND r.file_month = '2025-01'
WHERE c.file_month <> '2025-01'
