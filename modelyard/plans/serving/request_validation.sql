-- Why each prediction request fails the input rules.
-- DuckDB takes the first of repeated keys and accepts trailing commas, so this holds for bodies without.
WITH requests AS (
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
faults AS (
    SELECT request_id, count(*) FILTER (bad_pickup OR bad_dropoff OR bad_distance) AS bad,
        if(bool_or(bad_distance), ['distance'], []) || if(bool_or(bad_dropoff), ['do_zone'], [])
            || if(bool_or(bad_pickup), ['pu_zone'], []) AS names
    FROM checked
    GROUP BY request_id
)
SELECT request_id, len(items)::INT AS trip_count, if(items IS NULL, NULL, coalesce(bad, 0))::INT AS bad_trips,
    CASE
        WHEN items IS NULL THEN ['malformed']
        WHEN len(items) = 0 THEN ['empty']
        ELSE names || if(len(items) > 1000, ['too_many'], [])
    END AS reasons,
    len(reasons) = 0 AS is_valid
FROM parsed LEFT JOIN faults USING (request_id)
