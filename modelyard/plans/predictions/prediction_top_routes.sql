-- The twenty most frequently scored routes.
SELECT pu_location_id, do_location_id, count(*) AS prediction_count,
    avg(predicted_duration_minutes) AS avg_duration,
    row_number() OVER (ORDER BY count(*) DESC, pu_location_id, do_location_id)::INT AS rank
FROM predictions
GROUP BY pu_location_id, do_location_id
QUALIFY rank <= 20
