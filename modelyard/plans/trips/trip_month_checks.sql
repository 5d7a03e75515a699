WITH kept AS (
    SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS duration
    FROM trips
    WHERE duration BETWEEN 1 AND 60
), totals AS (
    SELECT file_month, count(*) AS kept_rows, avg(duration) AS avg_duration,
           count(*) FILTER (
               pu_location_id NOT BETWEEN 1 AND 265 OR do_location_id NOT BETWEEN 1 AND 265
               OR trip_distance <= 0 OR trip_distance > 100
           ) AS out_of_range_rows
    FROM kept GROUP BY file_month
), by_column AS (
    UNPIVOT (SELECT file_month, count(*) - count(COLUMNS(* EXCLUDE file_month)) FROM kept GROUP BY file_month)
    ON COLUMNS(* EXCLUDE file_month) INTO NAME column_name VALUE null_cells
), gaps AS (
    SELECT file_month, avg(null_cells) AS nulls_per_column,
           first(column_name ORDER BY null_cells DESC, column_name) FILTER (null_cells > 0) AS emptiest_column
    FROM by_column GROUP BY file_month
)
SELECT file_month, raw_rows, coalesce(kept_rows, 0) AS kept_rows, avg_duration,
       100 * nulls_per_column / kept_rows AS null_pct, emptiest_column,
       coalesce(out_of_range_rows, 0) AS out_of_range_rows,
       coalesce(kept_rows, 0) < 1000 AS low_volume, coalesce(null_pct > 10, false) AS high_nulls
FROM (SELECT file_month, count(*) AS raw_rows FROM trips GROUP BY file_month)
LEFT JOIN totals USING (file_month)
LEFT JOIN gaps USING (file_month)
