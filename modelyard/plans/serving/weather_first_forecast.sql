-- The first hourly temperature of each reply.
-- DuckDB takes the first of repeated keys and accepts trailing commas, so this holds for bodies without.
WITH replies AS (
    SELECT *, try_cast(body AS JSON) ->> '$.hourly.temperature_2m[0]' AS text FROM weather_responses
)
SELECT fetch_id, latitude, longitude,
    if(regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), try_cast(text AS DOUBLE), NULL)
        AS forecast_temperature
FROM replies
