-- Purchase rates, purchase span and order-value bucket of each user.
WITH prepared AS (
    SELECT *, greatest(days_since_registration, 30) AS days, 3000 * total_purchases::BIGINT AS hundredths,
        min(avg_order_value) OVER () AS low, max(avg_order_value) OVER () AS high
    FROM promo_users
)
SELECT user_id, total_purchases / greatest(days_since_registration, 1) AS purchases_per_day,
    round_even(hundredths / days, 0) / 100 AS purchases_per_month,
    days_since_registration - last_purchase_days AS purchase_span_days,
    CASE
        WHEN avg_order_value IS NULL THEN NULL
        WHEN low = high THEN 'medium'
        WHEN avg_order_value <= low + (high - low) / 3 THEN 'low'
        WHEN avg_order_value <= low + (high - low) * 2 / 3 THEN 'medium'
        ELSE 'high'
    END AS order_value_bucket
FROM prepared
