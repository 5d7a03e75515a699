-- The metadata of each saved model, and the newest of each kind.
SELECT model_dir, kind, metadata_json ->> 'model_name' AS model_name,
    metadata_json ->> 'version' AS model_version, coalesce(metadata_json ->> 'run_id', 'local') AS run_id,
    (metadata_json ->> 'rmse')::DOUBLE AS rmse,
    strptime(metadata_json ->> 'timestamp', '%Y%m%d_%H%M%S') AS trained_at,
    row_number() OVER (PARTITION BY kind ORDER BY modified_at DESC, model_dir DESC) = 1 AS is_deployed
FROM saved_models
