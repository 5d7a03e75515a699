-- Each prediction with its latest true duration.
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
SELECT prediction_id, model_version, batch_id, predicted_duration_minutes, actual_duration_minutes,
    reported_at, error
FROM labelled
