-- Requests, errors and latency per hour and endpoint.
SELECT date_trunc('hour', received_at) AS hour_start, endpoint,
    count(*) AS request_count, count(*) / 3600 AS requests_per_second,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (status_code BETWEEN 400 AND 599) / count(*) AS error_rate,
    avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM api_requests)
GROUP BY ALL
