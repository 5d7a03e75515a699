-- The response to each valid request.
-- DuckDB takes the first of repeated keys and accepts trailing commas, so this holds for bodies without.
WITH RECURSIVE model AS (
    SELECT *, metadata_json ->> 'model_name' AS model_name, metadata_json ->> 'version' AS model_version
    FROM saved_models
    WHERE kind = 'boosted'
    ORDER BY modified_at DESC, model_dir DESC
    LIMIT 1
),
requests AS (
    SELECT DISTINCT request_id, endpoint, try_cast(body AS JSON) AS document
    FROM api_requests
    WHERE endpoint IN ('/predict', '/predict/batch')
),
parsed AS (
    SELECT request_id,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
            WHEN endpoint = '/predict' THEN [document]
            WHEN json_type(document, '$.trips') = 'ARRAY' THEN json_extract(document, '$.trips[*]')
        END AS items
    FROM requests
),
fields AS (
    SELECT request_id, position, [
        if(regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), try_cast(text AS DOUBLE), NULL)
        FOR text IN json_extract_string(item, ['$.PULocationID', '$.DOLocationID', '$.trip_distance'])
    ] AS numbers
    FROM (SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM parsed)
),
asked AS (
    SELECT request_id, position,
        if(numbers[1] % 1 = 0, try_cast(numbers[1] AS BIGINT), NULL) AS pu_location_id,
        if(numbers[2] % 1 = 0, try_cast(numbers[2] AS BIGINT), NULL) AS do_location_id,
        numbers[3] AS trip_distance
    FROM fields
),
checked AS (
    SELECT *, (pu_location_id BETWEEN 1 AND 265) IS NOT TRUE AS bad_pickup,
        (do_location_id BETWEEN 1 AND 265) IS NOT TRUE AS bad_dropoff,
        (trip_distance > 0 AND trip_distance <= 100) IS NOT TRUE AS bad_distance
    FROM asked
),
accepted AS (
    SELECT *
    FROM checked
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY count(*) OVER request <= 1000
        AND NOT bool_or(bad_pickup OR bad_dropoff OR bad_distance) OVER request
),
tree_nodes AS (
    SELECT model_dir, base_value, unnest(nodes, recursive := true) FROM model
),
walk AS (
    SELECT DISTINCT pu_location_id, do_location_id, trip_distance, model_dir, tree_no, node_no
    FROM accepted, tree_nodes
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
)
SELECT request_id, count(*)::INT AS total, model_name, model_version,
    list(
        struct_pack(pu_location_id, do_location_id, trip_distance,
            predicted_duration_minutes := round(minutes, 2))
        ORDER BY position
    ) AS predictions
FROM accepted JOIN scores USING (pu_location_id, do_location_id, trip_distance) JOIN model USING (model_dir)
GROUP BY request_id, model_name, model_version
