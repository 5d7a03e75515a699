-- Each month with the next: their sizes, and the routes that only the second has.
WITH usable AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND trip_distance IS NOT NULL
),
routes AS (
    SELECT file_month, 'PU_DO=' || pu_location_id || '_' || do_location_id AS feature, count(*) AS n
    FROM usable
    GROUP BY ALL
),
months AS (
    SELECT file_month AS train_month,
        strftime((file_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS validation_month,
        sum(n)::BIGINT AS train_rows, count(*) + 1 AS feature_count,
        list_sort(list(feature) || ['trip_distance'])[1:5] AS first_features
    FROM routes
    GROUP BY file_month
)
SELECT train_month, validation_month, train_rows, coalesce(sum(later.n), 0)::BIGINT AS validation_rows,
    feature_count, first_features, count(later.n) FILTER (known.n IS NULL) AS unseen_routes,
    coalesce(sum(later.n) FILTER (known.n IS NULL), 0)::BIGINT AS unseen_rows
FROM months
LEFT JOIN routes later ON later.file_month = validation_month
LEFT JOIN routes known ON known.file_month = train_month AND known.feature = later.feature
GROUP BY ALL
