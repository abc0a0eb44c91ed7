-- Throughput and server errors per endpoint and minute.
SELECT endpoint, minute_end, requests / 60 AS request_rate, sum(requests) OVER w AS requests_5m,
       sum(errors) OVER w AS errors_5m, errors_5m / nullif(requests_5m, 0) AS error_ratio,
       CASE WHEN error_ratio >= 0.05 THEN 'red' WHEN error_ratio >= 0.01 THEN 'yellow'
            WHEN error_ratio < 0.01 THEN 'green' END AS band
FROM (SELECT regexp_extract(labels, ',endpoint=([^,]*),', 1) AS endpoint,
             date_trunc('minute', sampled_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS minute_end,
             sum(step) AS requests, sum(if(regexp_matches(labels, ',status_code=5[^,]{2},'), step, 0)) AS errors
      FROM samples WHERE metric = 'fraud_api_requests_total' GROUP BY ALL)
WINDOW w AS (PARTITION BY endpoint ORDER BY minute_end RANGE INTERVAL 4 MINUTE PRECEDING)
