-- The area under the ROC curve of each version, from the mid-ranks of its positives.
WITH offers AS (
    SELECT DISTINCT * FROM promo_scores WHERE probability IS NOT NULL AND outcome IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2 AS mid_rank
    FROM offers
)
SELECT model_version,
    count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
    (sum(mid_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY model_version
