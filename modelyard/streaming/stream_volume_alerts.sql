WITH counted AS (
    SELECT date_trunc('hour', prediction_timestamp) AS window_start, count(*) AS n FROM predictions GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR)) AS window_start FROM counted
)
SELECT window_start, coalesce(n, 0) AS prediction_count,
       avg(prediction_count) OVER (
           PARTITION BY hour(window_start) ORDER BY window_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS expected_count,
       CASE WHEN window_start = max(window_start) OVER () THEN NULL
            WHEN prediction_count = 0 THEN 'silent'
            WHEN prediction_count < expected_count / 2 THEN 'low' END AS alert
FROM hours LEFT JOIN counted USING (window_start)
