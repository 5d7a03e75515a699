-- The least-squares model of route and distance, applied to the validation month.
WITH usable AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL
),
train AS (
    SELECT * FROM usable WHERE file_month = '2025-01'
),
routes AS (
    SELECT pu_location_id, do_location_id, avg(trip_distance) AS miles, avg(duration) AS minutes,
        min(trip_distance) < max(trip_distance) AS varies
    FROM train
    GROUP BY ALL
),
fit AS (
    SELECT coalesce(sum((trip_distance - miles) * (duration - minutes)) / sum((trip_distance - miles) ^ 2), 0)
        AS slope
    FROM train JOIN routes USING (pu_location_id, do_location_id)
    WHERE varies
),
constants AS (
    SELECT pu_location_id, do_location_id, minutes - (FROM fit) * miles AS constant FROM routes
)
SELECT pu_location_id, do_location_id, trip_distance, duration, constant IS NOT NULL AS route_known,
    (FROM fit) AS slope,
    coalesce(constant, (SELECT avg(constant) FROM constants)) + (FROM fit) * trip_distance
        AS predicted_duration
FROM usable LEFT JOIN constants USING (pu_location_id, do_location_id)
WHERE file_month = '2025-02'
