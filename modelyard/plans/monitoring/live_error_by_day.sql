-- The errors of each day's predictions, and the change from the day before.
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
    SELECT prediction_timestamp::DATE AS prediction_date, count(*) AS prediction_count,
        count(error) AS labelled, avg(error) AS mean_error, avg(abs(error)) AS mae,
        sqrt(avg(error ^ 2)) AS rmse
    FROM labelled
    GROUP BY ALL
)
SELECT days.*, days.rmse - earlier.rmse AS rmse_change
FROM days LEFT JOIN days earlier ON earlier.prediction_date = days.prediction_date - 1
