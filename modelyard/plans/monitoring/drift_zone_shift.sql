-- Each zone's trips in each month and in the training month.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
cells AS (
    SELECT file_month, unnest(['pickup', 'dropoff']) AS feature, unnest([pu_location_id, do_location_id]) AS x
    FROM kept
),
paired AS (
    SELECT months.file_month, feature, x, count(x) FILTER (cells.file_month = '2025-01') AS r,
        count(x) FILTER (cells.file_month <> '2025-01') AS c
    FROM (SELECT DISTINCT file_month FROM kept WHERE file_month <> '2025-01') months
    JOIN cells ON cells.file_month IN (months.file_month, '2025-01')
    GROUP BY ALL
)
SELECT file_month, feature AS side, x AS zone_id, r AS reference_trips, c AS current_trips,
    CASE WHEN c = 0 THEN 'reference_only' WHEN r = 0 THEN 'current_only' ELSE 'both' END AS presence
FROM paired
WHERE x IS NOT NULL
