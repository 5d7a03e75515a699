-- Each version's threshold with the best F1, and its average precision, from one point per offer.
WITH offers AS (
    SELECT DISTINCT * FROM promo_scores WHERE probability IS NOT NULL AND outcome IS NOT NULL
),
points AS (
    SELECT model_version, probability, outcome,
        count(*) OVER at_least AS selected, sum(outcome) OVER at_least AS hits,
        sum(outcome) OVER (PARTITION BY model_version) AS positives
    FROM offers
    WINDOW at_least AS (PARTITION BY model_version ORDER BY probability DESC)
)
SELECT model_version, probability AS threshold, selected, hits / selected AS precision_score,
    coalesce(hits / nullif(positives, 0), 0) AS recall_score, 2 * hits / (selected + positives) AS f1_score,
    avg(hits / selected) FILTER (outcome = 1) OVER (PARTITION BY model_version) AS average_precision
FROM points
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1_score DESC, probability DESC) = 1
