-- The last seven days' predictions by ten-minute range.
WITH recent AS (
    SELECT least(greatest(floor(predicted_duration_minutes / 10), 0), 3)::INT AS tens
    FROM predictions
    QUALIFY prediction_timestamp >= max(prediction_timestamp) OVER () - INTERVAL 168 HOURS
)
SELECT ['0-10 min', '10-20 min', '20-30 min', '30+ min'][tens + 1] AS duration_range,
    count(*) AS prediction_count, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct
FROM recent
GROUP BY tens
