-- The errors of each served version.
WITH actuals AS (
    SELECT *
    FROM trip_actuals
    WHERE actual_duration_minutes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY reported_at DESC, actual_duration_minutes DESC
    ) = 1
),
labelled AS (
    SELECT *, actual_duration_minutes - predicted_duration_minutes AS error
    FROM predictions LEFT JOIN actuals USING (prediction_id)
)
SELECT model_name, model_version, count(*) AS labelled, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
    1 - avg(error ^ 2) / nullif(var_pop(actual_duration_minutes), 0) AS r2,
    100 * avg(abs(error / nullif(actual_duration_minutes, 0))) AS mape,
    count(*) FILTER (actual_duration_minutes = 0) AS zero_actuals,
    100 * avg((abs(error) <= 5)::INT) AS within_5_pct, 100 * avg((abs(error) <= 10)::INT) AS within_10_pct
FROM labelled
WHERE error IS NOT NULL
GROUP BY ALL
