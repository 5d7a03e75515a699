-- Requests and errors in fifteen-minute windows that start every five minutes.
WITH windowed AS (
    SELECT status_code,
        time_bucket(INTERVAL 5 MINUTES, received_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT * FROM api_requests)
)
SELECT window_start, count(*) AS request_count, count(*) / 900 AS requests_per_second,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (status_code BETWEEN 400 AND 599) / count(*) AS error_rate
FROM windowed
GROUP BY ALL
