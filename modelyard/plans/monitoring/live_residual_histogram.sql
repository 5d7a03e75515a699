-- Fifty equal bins of each version's errors.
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
residuals AS (
    SELECT model_name, model_version, error AS x FROM labelled
),
ranges AS (
    SELECT model_name, model_version, min(x) = max(x) AS constant,
        min(x) - if(constant, 0.5, 0) AS low, max(x) + if(constant, 0.5, 0) AS high
    FROM residuals
    WHERE x IS NOT NULL
    GROUP BY model_name, model_version
),
bins AS (
    SELECT *, low + (high - low) * bin / 50 AS lower_edge,
        if(bin = 49, high, low + (high - low) * (bin + 1) / 50) AS upper_edge
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
)
SELECT model_name, model_version, bin, lower_edge, upper_edge,
    count(x) FILTER (if(constant, bin = 25, x >= lower_edge AND (x < upper_edge OR bin = 49)))
        AS residual_count
FROM bins JOIN residuals USING (model_name, model_version)
GROUP BY ALL
