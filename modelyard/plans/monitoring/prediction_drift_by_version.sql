-- The Kolmogorov-Smirnov test of each version's predictions against those of the version before.
WITH versions AS (
    SELECT model_name, model_version,
        lag(model_version) OVER (PARTITION BY model_name ORDER BY min(prediction_timestamp), model_version)
            AS previous_version
    FROM predictions
    GROUP BY model_name, model_version
),
paired AS (
    SELECT v.*, predicted_duration_minutes AS x, count(*) FILTER (p.model_version = previous_version) AS r,
        count(*) FILTER (p.model_version = v.model_version) AS c
    FROM versions v
    JOIN predictions p
        ON p.model_name = v.model_name AND p.model_version IN (v.model_version, previous_version)
    WHERE previous_version IS NOT NULL
    GROUP BY ALL
),
sized AS (
    SELECT *, sum(r) OVER compared AS n, sum(c) OVER compared AS m
    FROM paired
    WINDOW compared AS (PARTITION BY model_name, model_version, previous_version)
),
gaps AS (
    SELECT *, abs(sum(r) OVER up_to / nullif(n, 0) - sum(c) OVER up_to / nullif(m, 0)) AS gap
    FROM sized
    WINDOW up_to AS (PARTITION BY model_name, model_version, previous_version ORDER BY x)
),
distances AS (
    SELECT model_name, model_version, previous_version, n, m, max(gap) AS statistic,
        max(gap) * sqrt(n * m / nullif(n + m, 0)) AS scaled
    FROM gaps
    GROUP BY model_name, model_version, previous_version, n, m
),
ks AS (
    SELECT * EXCLUDE (scaled), CASE
        WHEN scaled < 0.1 THEN 1
        ELSE list_sum([2 * (-1) ^ (k - 1) * exp(-2 * (k * scaled) ^ 2) FOR k IN range(1, 200)])
    END AS tail
    FROM distances
)
SELECT model_name, model_version, previous_version, n::BIGINT AS previous_rows, m::BIGINT AS current_rows,
    statistic, if(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS drifted
FROM ks
