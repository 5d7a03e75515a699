-- Sparse rows of zones and distance, with the vocabulary of the training month.
WITH usable AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL
),
names AS (
    SELECT 'PULocationID=' || pu_location_id AS feature FROM usable WHERE file_month = '2025-01'
    UNION SELECT 'DOLocationID=' || do_location_id FROM usable WHERE file_month = '2025-01'
    UNION SELECT 'trip_distance'
),
vocabulary AS (
    SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS i FROM names
)
SELECT if(file_month = '2025-01', 'train', 'validation') AS split, pu_location_id, do_location_id,
    (SELECT count(*)::INT FROM names) AS width,
    if(dropoff.i IS NULL, [], [dropoff.i]) || if(pickup.i IS NULL, [], [pickup.i])
        || [(SELECT i FROM vocabulary WHERE feature = 'trip_distance')] AS feature_indices,
    if(dropoff.i IS NULL, [], [1e0]) || if(pickup.i IS NULL, [], [1e0]) || [trip_distance] AS feature_values,
    duration
FROM usable
LEFT JOIN vocabulary pickup ON pickup.feature = 'PULocationID=' || pu_location_id
LEFT JOIN vocabulary dropoff ON dropoff.feature = 'DOLocationID=' || do_location_id
WHERE file_month IN ('2025-01', '2025-02')
