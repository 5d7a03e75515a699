-- Each user's one-hot features, without each column's first category.
WITH cells AS (
    SELECT user_id, if(md5(user_id) < '3333', 'test', 'train') AS split, unnest([1, 2, 3, 4]) AS place,
        unnest(['age_group', 'user_location', 'device_type', 'subscription_type']) AS column_name,
        unnest([age_group, user_location, device_type, subscription_type]) AS given
    FROM promo_users
),
codes AS (
    SELECT column_name AS name, place AS name_place, coalesce(given, 'Unknown') AS category,
        row_number() OVER (PARTITION BY column_name ORDER BY coalesce(given, 'Unknown')) AS number
    FROM cells
    WHERE split = 'train'
    GROUP BY 1, 2, 3
),
features AS (
    SELECT *, (count(*) FILTER (number > 1) OVER (ORDER BY name_place, number) - 1)::INT AS i FROM codes
)
SELECT user_id, split, (SELECT count(*)::INT FROM codes WHERE number > 1) AS width,
    coalesce(list(i ORDER BY place) FILTER (number > 1), []) AS active_indices,
    coalesce(list(name || '_' || category ORDER BY place) FILTER (number > 1), []) AS active_names,
    coalesce(list(column_name ORDER BY place) FILTER (number IS NULL), []) AS unseen_columns
FROM cells LEFT JOIN features ON name = column_name AND category = coalesce(given, 'Unknown')
GROUP BY user_id, split
