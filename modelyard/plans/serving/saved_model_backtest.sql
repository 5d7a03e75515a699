-- The error of every saved model in every month, against that of the oldest model.
WITH RECURSIVE usable AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL
),
tree_nodes AS (
    SELECT model_dir, base_value, unnest(nodes, recursive := true) FROM saved_models
),
walk AS (
    SELECT DISTINCT pu_location_id, do_location_id, trip_distance, model_dir, tree_no, node_no
    FROM usable, tree_nodes
    WHERE node_no = 0 AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        AND trip_distance IS NOT NULL
    UNION ALL
    SELECT pu_location_id, do_location_id, trip_distance, model_dir, tree_no,
        CASE
            WHEN feature = 'trip_distance' THEN if(trip_distance < threshold, low_node, high_node)
            WHEN (feature = 'PU_DO=' || pu_location_id || '_' || do_location_id)::INT < threshold
                THEN low_node
            ELSE high_node
        END
    FROM walk JOIN tree_nodes USING (model_dir, tree_no, node_no)
    WHERE feature IS NOT NULL
),
scores AS (
    SELECT pu_location_id, do_location_id, trip_distance, model_dir, base_value + sum(leaf_value) AS minutes
    FROM walk JOIN tree_nodes USING (model_dir, tree_no, node_no)
    WHERE feature IS NULL
    GROUP BY pu_location_id, do_location_id, trip_distance, model_dir, base_value
),
terms AS (
    SELECT model_dir, unnest(weights, recursive := true) FROM saved_models
),
errors AS (
    SELECT model_dir, file_month, duration - minutes AS error
    FROM usable JOIN scores USING (pu_location_id, do_location_id, trip_distance)
    UNION ALL
    SELECT m.model_dir, file_month,
        duration - (base_value + coalesce(route.weight, 0) + coalesce(slope.weight, 0) * trip_distance)
    FROM usable
    JOIN saved_models m ON kind = 'linear'
    LEFT JOIN terms slope ON slope.model_dir = m.model_dir AND slope.feature = 'trip_distance'
    LEFT JOIN terms route
        ON route.model_dir = m.model_dir
        AND route.feature = 'PU_DO=' || pu_location_id || '_' || do_location_id
),
measured AS (
    SELECT model_dir, file_month, count(*) AS trip_count, avg(abs(error)) AS mae,
        sqrt(avg(error ^ 2)) AS rmse
    FROM errors
    GROUP BY ALL
)
SELECT measured.*,
    100 * (1 - rmse / nullif(first(rmse) OVER (PARTITION BY file_month ORDER BY modified_at, model_dir), 0))
        AS improvement_pct
FROM measured JOIN saved_models USING (model_dir)
