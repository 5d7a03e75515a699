-- The training and test days of each series in five expanding folds.
WITH days AS (
    SELECT DISTINCT * FROM daily_demand
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY sale_date) - 30 AS place,
        count(*) OVER (PARTITION BY series_id) - 30 AS n
    FROM days
),
folds AS (
    SELECT *, n // 6 AS block, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered WHERE place > 0 AND n >= 6
)
SELECT series_id, fold, sale_date, if(place <= n - (6 - fold) * block, 'train', 'test') AS role, units_sold
FROM folds
WHERE place <= n - (5 - fold) * block
