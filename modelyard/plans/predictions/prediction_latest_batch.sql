-- All predictions of the batch that was saved last.
SELECT *
FROM predictions
WHERE batch_id = (SELECT batch_id FROM predictions ORDER BY prediction_timestamp DESC, batch_id DESC LIMIT 1)
