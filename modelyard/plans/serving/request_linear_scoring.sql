-- Each single-trip request, answered by the linear model.
-- DuckDB takes the first of repeated keys and accepts trailing commas, so this holds for bodies without.
WITH model AS (
    SELECT *, metadata_json ->> 'model_name' AS model_name, metadata_json ->> 'version' AS model_version
    FROM saved_models
    WHERE kind = 'linear'
    ORDER BY modified_at DESC, model_dir DESC
    LIMIT 1
),
requests AS (
    SELECT DISTINCT request_id, endpoint, try_cast(body AS JSON) AS document
    FROM api_requests
    WHERE endpoint IN ('/predict')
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
terms AS (
    SELECT unnest(weights, recursive := true) FROM model
),
answers AS (
    SELECT request_id, pu_location_id || '_' || do_location_id AS route, trip_distance,
        feature IS NOT NULL AS route_known,
        (SELECT base_value FROM model) + coalesce(weight, 0)
            + trip_distance * coalesce((SELECT weight FROM terms WHERE feature = 'trip_distance'), 0)
            AS duration
    FROM asked LEFT JOIN terms ON feature = 'PU_DO=' || pu_location_id || '_' || do_location_id
    WHERE route IS NOT NULL AND trip_distance IS NOT NULL
)
SELECT request_id, route, trip_distance, route_known, duration
FROM requests LEFT JOIN answers USING (request_id)
