-- The summary of scoring the newest batch and adding it to the store.
WITH RECURSIVE model AS (
    SELECT *, metadata_json ->> 'model_name' AS model_name, metadata_json ->> 'version' AS model_version
    FROM saved_models
    WHERE kind = 'boosted'
    ORDER BY modified_at DESC, model_dir DESC
    LIMIT 1
),
batch AS (
    SELECT DISTINCT *
    FROM batch_inputs
    WHERE batch_id = (SELECT batch_id FROM batch_inputs ORDER BY modified_at DESC, batch_id DESC LIMIT 1)
),
tree_nodes AS (
    SELECT model_dir, base_value, unnest(nodes, recursive := true) FROM model
),
walk AS (
    SELECT DISTINCT pu_location_id, do_location_id, trip_distance, model_dir, tree_no, node_no
    FROM batch, tree_nodes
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
others AS (
    SELECT batch_id FROM predictions ANTI JOIN batch USING (batch_id)
)
SELECT batch_id, count(*) AS trips_read, count(*) - count(minutes) AS rejected,
    count(minutes) AS records_saved, (SELECT model_name FROM model) AS model_name,
    (SELECT model_version FROM model) AS model_version,
    (SELECT (metadata_json ->> 'rmse')::DOUBLE FROM model) AS model_rmse,
    avg(minutes) AS avg_duration, min(minutes) AS min_duration,
    max(minutes) AS max_duration, stddev_pop(minutes) AS std_duration,
    (SELECT count(*) FROM others) + count(minutes) AS total_predictions,
    (SELECT count(DISTINCT batch_id) FROM others) + sign(count(minutes)) AS unique_batches
FROM batch LEFT JOIN scores USING (pu_location_id, do_location_id, trip_distance)
GROUP BY batch_id
