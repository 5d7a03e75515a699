-- Each version's probabilities against its take-up, in ten bins.
WITH offers AS (
    SELECT DISTINCT * FROM promo_scores WHERE probability IS NOT NULL AND outcome IS NOT NULL
),
bins AS (
    SELECT model_version, least(floor(probability * 10), 9)::INT AS bin, count(*) AS offer_count,
        avg(probability) AS mean_probability, avg(outcome) AS observed_rate
    FROM offers
    GROUP BY ALL
),
versions AS (
    SELECT model_version, count(*) AS total, avg((probability - outcome) ^ 2) AS brier_score FROM offers GROUP BY ALL
)
SELECT bins.*, brier_score,
    sum(offer_count * abs(mean_probability - observed_rate)) OVER (PARTITION BY model_version) / total
        AS calibration_error
FROM bins JOIN versions USING (model_version)
