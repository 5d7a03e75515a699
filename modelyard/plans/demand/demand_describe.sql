-- Counts, moments, quartiles and dates of each numeric column.
WITH days AS (
    SELECT DISTINCT * FROM daily_demand
),
cells AS (
    SELECT sale_date,
        unnest(['units_sold', 'temperature', 'has_campaign', 'campaign_spend', 'avg_catalog_price'])
            AS column_name,
        unnest([units_sold, temperature, has_campaign, campaign_spend, avg_catalog_price])::DOUBLE AS x
    FROM days
)
SELECT column_name, count(x) AS value_count, count(*) - count(x) AS null_count, avg(x) AS mean,
    stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
    min(sale_date) FILTER (x IS NOT NULL) AS first_date, max(sale_date) FILTER (x IS NOT NULL) AS last_date
FROM cells
GROUP BY ALL
