-- Use as a share of the limits, per namespace and five minutes.
SELECT regexp_extract(labels, ',namespace=([^,]*),', 1) AS namespace, window_start,
       sum(level) FILTER (metric = 'container_spec_cpu_quota') AS cpu_limit,
       sum(level) FILTER (metric = 'container_spec_memory_limit_bytes') AS memory_limit,
       sum(cores) FILTER (metric = 'container_cpu_usage_seconds_total') / nullif(cpu_limit, 0) AS cpu_share,
       sum(level) FILTER (metric = 'container_memory_usage_bytes') / nullif(memory_limit, 0) AS memory_share
FROM (SELECT metric, instance, labels, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS window_start,
             sum(step) / 300 AS cores, avg(reading) AS level
      FROM samples WHERE starts_with(metric, 'container_') GROUP BY ALL)
GROUP BY 1, 2
