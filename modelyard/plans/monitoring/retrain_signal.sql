-- Age, drift and error signals of each served version.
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
),
days AS (
    SELECT model_name, model_version, prediction_timestamp::DATE AS day, sqrt(avg(error ^ 2)) AS rmse
    FROM labelled
    GROUP BY ALL
),
versions AS (
    SELECT model_name, model_version, ((SELECT max(day) FROM days) - min(day))::INT AS age_days,
        arg_min(rmse, day) AS first_rmse, arg_max(rmse, day) AS last_rmse
    FROM days
    GROUP BY model_name, model_version
),
paired AS (
    SELECT model_name, model_version, trip_distance AS x, 1 AS r, 0 AS c
    FROM versions JOIN trips ON file_month = '2025-01' AND trip_distance IS NOT NULL
    UNION ALL
    SELECT model_name, model_version, trip_distance, 0, 1 FROM predictions
),
sized AS (
    SELECT *, sum(r) OVER compared AS n, sum(c) OVER compared AS m
    FROM paired
    WINDOW compared AS (PARTITION BY model_name, model_version)
),
gaps AS (
    SELECT *, abs(sum(r) OVER up_to / nullif(n, 0) - sum(c) OVER up_to / nullif(m, 0)) AS gap
    FROM sized
    WINDOW up_to AS (PARTITION BY model_name, model_version ORDER BY x)
),
distances AS (
    SELECT model_name, model_version, n, m, max(gap) AS ks_statistic FROM gaps GROUP BY ALL
)
SELECT model_name, model_version, age_days, ks_statistic, first_rmse, last_rmse, age_days >= 30 AS by_age,
    coalesce(ks_statistic > 1.358 * sqrt((n + m) / nullif(n * m, 0)), false) AS by_drift,
    coalesce(last_rmse > 1.1 * first_rmse, false) AS by_error, by_age OR by_drift OR by_error AS retrain
FROM versions JOIN distances USING (model_name, model_version)
