-- The ten columns of each processed month with the most nulls.
WITH kept AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
),
filled AS (
    SELECT file_month, count(*) AS n,
        count(COLUMNS(* EXCLUDE (file_month, vendor_id, pickup_datetime, dropoff_datetime)))
    FROM kept
    GROUP BY file_month
),
by_column AS (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (file_month, n)) INTO NAME column_name VALUE present
)
SELECT file_month, column_name, n - present AS null_count, (n - present) / n AS null_rate,
    row_number() OVER (PARTITION BY file_month ORDER BY present, column_name)::INT AS rank
FROM by_column
QUALIFY rank <= 10
