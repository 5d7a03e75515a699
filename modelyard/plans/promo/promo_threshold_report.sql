-- Precision, recall, F1 and accuracy of each version at three thresholds.
WITH offers AS (
    SELECT DISTINCT * FROM promo_scores WHERE probability IS NOT NULL AND outcome IS NOT NULL
),
decisions AS (
    SELECT *, (probability >= threshold)::INT AS predicted, unnest([0, 1]) AS class
    FROM (SELECT *, unnest([3e-1, 5e-1, 7e-1]) AS threshold FROM offers)
),
tallies AS (
    SELECT model_version, threshold, class, count(*) FILTER (outcome = class) AS support,
        count(*) FILTER (predicted = class) AS claims,
        count(*) FILTER (predicted = class AND outcome = class) AS hits,
        avg((predicted = outcome)::INT) AS accuracy
    FROM decisions
    GROUP BY ALL
),
classes AS (
    SELECT model_version, threshold, class::VARCHAR AS label,
        if(hits = 0, 0, hits / claims) AS precision_score, if(hits = 0, 0, hits / support) AS recall_score,
        if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support, accuracy
    FROM tallies
)
SELECT * FROM classes
UNION ALL
SELECT model_version, threshold, 'macro', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY ALL
UNION ALL
SELECT model_version, threshold, 'weighted', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
    sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY ALL
