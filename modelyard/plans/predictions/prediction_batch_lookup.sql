-- All predictions of one batch.
SELECT * FROM predictions WHERE batch_id = '20250215_020000'
