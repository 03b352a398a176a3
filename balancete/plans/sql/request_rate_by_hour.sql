WITH r AS (SELECT DISTINCT * FROM lookup_requests)
SELECT date_trunc('hour', requested_at) AS window_start, endpoint, count(*) AS requests
FROM r
GROUP BY 1, 2
