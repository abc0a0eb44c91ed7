-- Cores and memory per namespace and five minutes.
SELECT regexp_extract(labels, ',namespace=([^,]*),', 1) AS namespace, window_start,
       sum(cores) FILTER (metric = 'container_cpu_usage_seconds_total') AS cpu_cores,
       sum(level) FILTER (metric = 'container_memory_usage_bytes') AS memory_bytes
FROM (SELECT metric, instance, labels, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS window_start,
             sum(step) / 300 AS cores, avg(reading) AS level
      FROM samples WHERE metric IN ('container_cpu_usage_seconds_total', 'container_memory_usage_bytes') GROUP BY ALL)
GROUP BY ALL
