-- The correlation of each lag and rolling mean with demand, per series.
WITH days AS (
    SELECT DISTINCT * FROM daily_demand
),
history AS (
    SELECT series_id, units_sold,
        lag(units_sold, 1) OVER series AS lag_1,
        lag(units_sold, 7) OVER series AS lag_7,
        lag(units_sold, 14) OVER series AS lag_14,
        lag(units_sold, 30) OVER series AS lag_30,
        avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7,
        avg(units_sold) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_14,
        avg(units_sold) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30
    FROM days
    WINDOW series AS (PARTITION BY series_id ORDER BY sale_date)
    QUALIFY row_number() OVER series > 30
),
cells AS (
    SELECT series_id, units_sold,
        unnest(['lag_1', 'lag_7', 'lag_14', 'lag_30', 'rolling_7', 'rolling_14', 'rolling_30']) AS feature,
        unnest([lag_1, lag_7, lag_14, lag_30, rolling_7, rolling_14, rolling_30])::DOUBLE AS x
    FROM history
)
SELECT series_id, feature, count(*) AS row_count,
    CASE
        WHEN min(x) = max(x) OR min(units_sold) = max(units_sold) THEN NULL
        WHEN abs(corr(units_sold, x)) < 1e-9 THEN 0
        ELSE corr(units_sold, x)
    END AS correlation
FROM cells
GROUP BY ALL
