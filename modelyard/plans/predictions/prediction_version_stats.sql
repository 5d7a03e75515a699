-- Each version's predictions, and the change of their mean from the version before it as text.
WITH versions AS (
    SELECT model_version, count(*) AS total_predictions, avg(predicted_duration_minutes) AS mean,
        min(predicted_duration_minutes) AS low, max(predicted_duration_minutes) AS high
    FROM predictions
    GROUP BY ALL
)
SELECT model_version, total_predictions, round(mean, 2) AS avg_duration, round(low, 2) AS min_duration,
    round(high, 2) AS max_duration,
    round(mean - lag(mean) OVER (ORDER BY model_version), 2) AS change_vs_previous
FROM versions
