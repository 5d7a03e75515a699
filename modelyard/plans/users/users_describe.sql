-- Counts, moments, quartiles and the correlation with the label of each measure.
WITH cells AS (
    SELECT give_promotion,
        unnest(['days_since_registration', 'total_purchases', 'avg_order_value',
                'last_purchase_days', 'sessions_last_30_days', 'time_on_site_minutes',
                'pages_per_session', 'cart_abandonment_rate', 'purchase_frequency']) AS feature,
        unnest([days_since_registration, total_purchases, avg_order_value, last_purchase_days,
                sessions_last_30_days, time_on_site_minutes, pages_per_session,
                cart_abandonment_rate, purchase_frequency])::DOUBLE AS x
    FROM promo_users
)
SELECT feature, count(x) AS value_count, count(*) - count(x) AS null_count, avg(x) AS mean,
    stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
    if(isfinite(corr(give_promotion, x)), corr(give_promotion, x), NULL) AS correlation
FROM cells
GROUP BY ALL
