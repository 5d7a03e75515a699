-- Ten equal bins of each measure.
WITH cells AS (
    SELECT
        unnest(['days_since_registration', 'total_purchases', 'avg_order_value',
                'last_purchase_days', 'sessions_last_30_days', 'time_on_site_minutes',
                'pages_per_session', 'cart_abandonment_rate', 'purchase_frequency']) AS feature,
        unnest([days_since_registration, total_purchases, avg_order_value, last_purchase_days,
                sessions_last_30_days, time_on_site_minutes, pages_per_session,
                cart_abandonment_rate, purchase_frequency])::DOUBLE AS x
    FROM promo_users
),
ranges AS (
    SELECT feature, min(x) = max(x) AS constant,
        min(x) - if(constant, 0.5, 0) AS low, max(x) + if(constant, 0.5, 0) AS high
    FROM cells
    WHERE x IS NOT NULL
    GROUP BY feature
),
bins AS (
    SELECT *, low + (high - low) * bin / 10 AS lower_edge,
        if(bin = 9, high, low + (high - low) * (bin + 1) / 10) AS upper_edge
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges)
)
SELECT feature, bin, lower_edge, upper_edge,
    count(x) FILTER (if(constant, bin = 5, x >= lower_edge AND (x < upper_edge OR bin = 9)))
        AS user_count
FROM bins JOIN cells USING (feature)
GROUP BY ALL
