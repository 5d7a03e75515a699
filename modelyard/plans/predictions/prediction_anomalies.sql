-- Predictions above the mean plus three variances, or plus three standard deviations.
WITH measured AS (
    SELECT *, avg(predicted_duration_minutes) OVER () AS mean,
        var_pop(predicted_duration_minutes) OVER () AS spread
    FROM predictions
),
limited AS (
    SELECT *, unnest(['variance', 'stddev']) AS rule,
        unnest([mean + 3 * spread, mean + 3 * sqrt(spread)]) AS upper_limit
    FROM measured
)
SELECT rule, prediction_id, batch_id, pu_location_id, do_location_id, trip_distance,
    predicted_duration_minutes, upper_limit,
    round(100 * (predicted_duration_minutes - mean) / nullif(mean, 0), 2) AS deviation_pct
FROM limited
WHERE predicted_duration_minutes > upper_limit
