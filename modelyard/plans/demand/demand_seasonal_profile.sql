-- Each series' mean demand by weekday and by month.
WITH days AS (
    SELECT DISTINCT * FROM daily_demand
)
SELECT series_id, 'weekday' AS season, (isodow(sale_date) - 1)::INT AS period,
    count(*) AS day_count, avg(units_sold) AS avg_units
FROM days
GROUP BY ALL
UNION ALL
SELECT series_id, 'month', month(sale_date)::INT, count(*), avg(units_sold)
FROM days
GROUP BY ALL
