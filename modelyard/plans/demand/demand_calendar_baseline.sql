-- The rule-based demand of each day, and the departure from it.
WITH days AS (
    SELECT DISTINCT * FROM daily_demand
),
parts AS (
    SELECT *, sale_date - min(sale_date) OVER (PARTITION BY series_id) AS age,
        [-20, -10, 0, 10, 30, 40, 15][isodow(sale_date)] AS weekday_effect,
        [-30, -15, 0, 5, 15, -10, -15, -5, 10, 15, 30, 50][month(sale_date)] AS month_effect
    FROM days
)
SELECT series_id, sale_date, 15 * age / 100 AS trend, weekday_effect, month_effect,
    greatest(round_even((100 * (200 + weekday_effect + month_effect) + 15 * age) / 100, 0), 0)::INT
        AS expected_units,
    units_sold - expected_units AS residual,
    22 - 10 * cos(2 * pi() * (dayofyear(sale_date) - 15) / 365) AS normal_temperature
FROM parts
