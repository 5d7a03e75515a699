WITH RECURSIVE batches AS (
    SELECT batch_id, count(*) AS m, min(prediction_timestamp) AS since,
           list_sort(list(DISTINCT [model_name, model_version])) AS versions
    FROM predictions
    GROUP BY batch_id
), pairs AS (
    SELECT batch_id, lag(batch_id) OVER succession AS previous_batch_id, lag(m) OVER succession AS n, m,
           versions <> lag(versions) OVER succession AS model_changed
    FROM batches
    WINDOW succession AS (ORDER BY since, batch_id)
    QUALIFY n IS NOT NULL
), measured AS (
    SELECT batch_id, unnest(['prediction', 'distance']) AS feature,
           unnest([predicted_duration_minutes, trip_distance]) AS value
    FROM predictions
), pooled AS (
    SELECT pairs.batch_id, feature, value, 1 AS earlier FROM pairs JOIN measured ON measured.batch_id = previous_batch_id
    UNION ALL
    SELECT batch_id, feature, value, 0 FROM pairs JOIN measured USING (batch_id)
), steps AS (
    SELECT *, sum(earlier) OVER upto AS i, sum(1 - earlier) OVER upto AS j
    FROM pooled JOIN pairs USING (batch_id)
    WINDOW upto AS (PARTITION BY batch_id, feature ORDER BY value)
), gaps AS (
    SELECT batch_id, feature, n, m, max(abs(i * m - j * n))::BIGINT AS gap FROM steps GROUP BY ALL
), walk (n, m, gap, i, j, chance) AS (
    SELECT DISTINCT n, m, gap, 0, 0, 1::DOUBLE FROM gaps
    UNION ALL
    SELECT n, m, gap, i + side, j + 1 - side, sum(chance * if(side = 1, n - i, m - j) / (n + m - i - j))
    FROM (SELECT *, unnest([0, 1]) AS side FROM walk WHERE abs(i * m - j * n) < gap)
    WHERE i + side <= n AND j + 1 - side <= m
    GROUP BY ALL
), tails AS (
    SELECT n, m, gap, if(sum(chance) < 1e-9, 0, sum(chance)) AS p_value
    FROM walk
    WHERE abs(i * m - j * n) >= gap
    GROUP BY ALL
), scaled AS (
    SELECT *, p_value / cume_dist() OVER (PARTITION BY feature ORDER BY p_value) AS scaled_p
    FROM gaps JOIN tails USING (n, m, gap)
), tests AS MATERIALIZED (
    SELECT *, min(scaled_p) OVER (PARTITION BY feature ORDER BY p_value DESC) AS q_value FROM scaled
)
SELECT batch_id, previous_batch_id, own.gap / (own.n * own.m) AS statistic, own.p_value, own.q_value,
       distance.q_value AS distance_q_value, model_changed,
       CASE
           WHEN round(own.q_value, 12) > 0.05 THEN NULL
           WHEN model_changed THEN 'model'
           WHEN round(distance.q_value, 12) <= 0.05 THEN 'inputs'
           ELSE 'unexplained'
       END AS alert
FROM pairs JOIN tests AS own USING (batch_id) JOIN tests AS distance USING (batch_id)
WHERE own.feature = 'prediction' AND distance.feature = 'distance'
