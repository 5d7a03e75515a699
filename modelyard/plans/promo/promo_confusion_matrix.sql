-- True against predicted classes of each version, empty cells included.
WITH offers AS (
    SELECT DISTINCT * FROM promo_scores WHERE probability IS NOT NULL AND outcome IS NOT NULL
),
cells AS (
    SELECT DISTINCT model_version, unnest([0, 0, 1, 1]) AS outcome, unnest([0, 1, 0, 1]) AS predicted
    FROM offers
)
SELECT model_version, outcome, predicted, count(score_id) AS offer_count
FROM cells
LEFT JOIN (SELECT *, (probability >= 0.5)::INT AS predicted FROM offers)
    USING (model_version, outcome, predicted)
GROUP BY ALL
