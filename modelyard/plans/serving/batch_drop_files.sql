-- What each batch's drop holds.
WITH waiting AS (
    SELECT DISTINCT * FROM batch_inputs
)
SELECT batch_id, 'taxi_batch_' || batch_id AS drop_name, count(*) AS trip_count,
    avg(trip_distance) AS avg_distance, count(*) FILTER (pu_location_id = do_location_id) AS same_zone_trips,
    max(modified_at) AS modified_at,
    row_number() OVER (ORDER BY max(modified_at) DESC, batch_id DESC) = 1 AS is_newest
FROM waiting
GROUP BY batch_id
