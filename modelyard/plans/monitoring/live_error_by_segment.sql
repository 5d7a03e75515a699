-- The errors of each served version by pickup zone, dropoff zone and range of distance.
WITH actuals AS (
    SELECT *
    FROM trip_actuals
    WHERE actual_duration_minutes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY reported_at DESC, actual_duration_minutes DESC
    ) = 1
),
labelled AS (
    SELECT model_name, model_version, actual_duration_minutes - predicted_duration_minutes AS error,
        pu_location_id::VARCHAR AS pu_location_id, do_location_id::VARCHAR AS do_location_id,
        CASE
            WHEN trip_distance < 1 THEN 'under 1' WHEN trip_distance < 3 THEN '1 to 3'
            WHEN trip_distance < 10 THEN '3 to 10' ELSE '10 and over'
        END AS trip_distance
    FROM predictions JOIN actuals USING (prediction_id)
),
versions AS (
    SELECT model_name, model_version, nullif(sum(error ^ 2), 0) AS squared, count(*) AS total FROM labelled GROUP BY ALL
)
SELECT model_name, model_version, feature, segment, count(*) AS labelled, avg(error) AS mean_error,
    avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse, sqrt(avg(error ^ 2) / (squared / total)) AS rmse_ratio,
    100 * sum(error ^ 2) / squared AS error_share_pct
FROM (UNPIVOT labelled ON pu_location_id, do_location_id, trip_distance INTO NAME feature VALUE segment)
JOIN versions USING (model_name, model_version)
GROUP BY model_name, model_version, feature, segment, squared, total
