-- The newest thousand predictions of one version within a period.
SELECT * EXCLUDE (run_id),
    row_number() OVER (ORDER BY prediction_timestamp DESC, prediction_id DESC)::INT AS rank
FROM predictions
WHERE model_version = '7'
    AND prediction_timestamp BETWEEN TIMESTAMP '2025-02-23 00:00:00' AND TIMESTAMP '2025-02-27 06:00:00'
QUALIFY rank <= 1000
