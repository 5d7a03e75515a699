-- Fifty equal bins of each month's kept durations, placed by whole-number arithmetic.
WITH kept AS (
    SELECT file_month, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros
    FROM trips
    WHERE micros BETWEEN 60000000 AND 3600000000
),
ranges AS (
    SELECT file_month, if(min(micros) = max(micros), 30000000, 0) AS padding,
        min(micros) - padding AS low, max(micros) + padding AS high
    FROM kept
    GROUP BY file_month
),
filled AS (
    SELECT file_month, least((micros - low) * 50 // (high - low), 49) AS bin, count(*) AS n
    FROM kept JOIN ranges USING (file_month)
    GROUP BY ALL
)
SELECT file_month, bin::INT AS bin, (low + (high - low) * bin / 50) / 6e7 AS lower_edge,
    (low + (high - low) * (bin + 1) / 50) / 6e7 AS upper_edge, coalesce(n, 0) AS trip_count
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN filled USING (file_month, bin)
