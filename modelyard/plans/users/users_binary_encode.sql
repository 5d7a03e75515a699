-- Each user's category numbers and their bits.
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
widths AS (
    SELECT name AS column_name, length(bin(count(*))) AS width FROM codes GROUP BY ALL
),
coded AS (
    SELECT user_id, column_name, split, coalesce(number, 0)::INT AS code
    FROM cells LEFT JOIN codes ON name = column_name AND category = coalesce(given, 'Unknown')
)
SELECT coded.*, [((code >> shift) & 1)::INT FOR shift IN range(coalesce(width, 0) - 1, -1, -1)] AS bits
FROM coded LEFT JOIN widths USING (column_name)
