-- Every measure filled and scaled with statistics of the training users.
WITH cells AS (
    SELECT user_id, if(md5(user_id) < '3333', 'test', 'train') AS split,
        unnest(['days_since_registration', 'total_purchases', 'avg_order_value',
                'last_purchase_days', 'sessions_last_30_days', 'time_on_site_minutes',
                'pages_per_session', 'cart_abandonment_rate', 'purchase_frequency']) AS feature,
        unnest([days_since_registration, total_purchases, avg_order_value, last_purchase_days,
                sessions_last_30_days, time_on_site_minutes, pages_per_session,
                cart_abandonment_rate, purchase_frequency])::DOUBLE AS x
    FROM promo_users
),
fillers AS (
    SELECT feature, median(x) AS median, avg(x) AS mean FROM cells WHERE split = 'train' GROUP BY ALL
),
filled AS (
    SELECT user_id, feature, split, coalesce(x, median) AS median_filled, coalesce(x, mean) AS mean_filled
    FROM cells LEFT JOIN fillers USING (feature)
),
scalers AS (
    SELECT feature, avg(median_filled) AS center, stddev_pop(median_filled) AS deviation,
        min(median_filled) AS low, max(median_filled) AS high
    FROM filled
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT filled.*, (median_filled - center) / if(low = high, 1, deviation) AS standardized,
    (median_filled - low) / if(low = high, 1, high - low) AS min_max
FROM filled LEFT JOIN scalers USING (feature)
