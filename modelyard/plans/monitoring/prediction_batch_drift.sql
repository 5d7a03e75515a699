WITH RECURSIVE pairs AS (
    SELECT batch_id, lag(batch_id) OVER succession AS previous_batch_id,
           lag(count(*)) OVER succession AS n, count(*) AS m
    FROM predictions
    GROUP BY batch_id
    WINDOW succession AS (ORDER BY min(prediction_timestamp), batch_id)
    QUALIFY n IS NOT NULL
), pooled AS (
    SELECT pairs.batch_id, predicted_duration_minutes AS value, 1 AS earlier
    FROM pairs JOIN predictions ON predictions.batch_id = previous_batch_id
    UNION ALL
    SELECT batch_id, predicted_duration_minutes, 0 FROM pairs JOIN predictions USING (batch_id)
), steps AS (
    SELECT *, sum(earlier) OVER upto AS i, sum(1 - earlier) OVER upto AS j
    FROM pooled JOIN pairs USING (batch_id)
    WINDOW upto AS (PARTITION BY batch_id ORDER BY value)
), gaps AS (
    SELECT batch_id, n, m, max(abs(i * m - j * n))::BIGINT AS gap FROM steps GROUP BY ALL
), walk (batch_id, n, m, gap, i, j, chance) AS (
    SELECT batch_id, n, m, gap, 0, 0, 1::DOUBLE FROM gaps
    UNION ALL
    SELECT batch_id, n, m, gap, i + side, j + 1 - side, sum(chance * if(side = 1, n - i, m - j) / (n + m - i - j))
    FROM (SELECT *, unnest([0, 1]) AS side FROM walk WHERE abs(i * m - j * n) < gap)
    WHERE i + side <= n AND j + 1 - side <= m
    GROUP BY ALL
), tails AS (
    SELECT batch_id, sum(chance) AS tail FROM walk WHERE abs(i * m - j * n) >= gap GROUP BY batch_id
), edges AS (
    SELECT batch_id, list(edge) AS edges
    FROM (
        SELECT batch_id, min(value) AS edge FROM steps, range(1, 10) AS t (k) WHERE 10 * i >= k * n GROUP BY batch_id, k
    )
    GROUP BY batch_id
), shares AS (
    SELECT batch_id, greatest(sum(earlier) / n, 0.0001) AS r, greatest(sum(1 - earlier) / m, 0.0001) AS c
    FROM steps JOIN edges USING (batch_id)
    GROUP BY batch_id, n, m, len(list_filter(edges, lambda edge: edge < value))
)
SELECT batch_id, previous_batch_id, n AS previous_rows, m AS current_rows, gap / (n * m) AS statistic,
       if(tail < 1e-9, 0, tail) AS p_value, round(tail, 13) < 0.05 AS drifted, psi
FROM pairs
JOIN gaps USING (batch_id, n, m)
JOIN tails USING (batch_id)
JOIN (SELECT batch_id, sum((c - r) * ln(c / r)) AS psi FROM shares GROUP BY batch_id) USING (batch_id)
