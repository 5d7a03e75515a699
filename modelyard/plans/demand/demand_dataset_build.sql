-- Calendar, lag and rolling features of each day after a series' first thirty.
WITH days AS (
    SELECT DISTINCT * FROM daily_demand
)
SELECT series_id, sale_date, units_sold, (isodow(sale_date) - 1)::INT AS day_of_week,
    month(sale_date)::INT AS month, (isodow(sale_date) >= 6)::INT AS is_weekend,
    (strftime(sale_date, '%m-%d') BETWEEN '05-08' AND '05-14'
        OR strftime(sale_date, '%m-%d') BETWEEN '11-20' AND '11-27'
        OR strftime(sale_date, '%m-%d') BETWEEN '12-15' AND '12-25')::INT AS is_special_event,
    temperature, has_campaign, campaign_spend, avg_catalog_price,
    (sale_date - min(sale_date) OVER series)::INT AS days_since_start,
    lag(units_sold, 1) OVER series AS units_sold_lag_1,
    lag(units_sold, 7) OVER series AS units_sold_lag_7,
    avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS units_sold_rolling_7,
    avg(units_sold) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS units_sold_rolling_30
FROM days
WINDOW series AS (PARTITION BY series_id ORDER BY sale_date)
QUALIFY row_number() OVER series > 30
