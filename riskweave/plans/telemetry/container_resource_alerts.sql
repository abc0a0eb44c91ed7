-- Episodes of containers short of processor or memory.
WITH containers AS (
    SELECT *, sum(step) OVER (PARTITION BY metric, instance, label_set ORDER BY t RANGE 299999999 PRECEDING) AS increase
    FROM samples WHERE contains(labels, ',namespace=risk-prod,')
),
judged AS (
    SELECT 'HighCPUUsage' AS alertname, 600 AS hold, instance, label_set, sampled_at,
           round(a.increase / nullif(300 * b.reading, 0), 6) > 0.85 AS met
    FROM containers a JOIN containers b USING (instance, label_set, sampled_at)
    WHERE a.metric = 'container_cpu_usage_seconds_total' AND b.metric = 'container_spec_cpu_quota'
    UNION ALL
    SELECT 'HighMemoryUsage', 300, instance, label_set, sampled_at, round(a.reading / nullif(b.reading, 0), 6) > 0.90
    FROM containers a JOIN containers b USING (instance, label_set, sampled_at)
    WHERE a.metric = 'container_memory_usage_bytes' AND b.metric = 'container_spec_memory_limit_bytes'
    UNION ALL
    SELECT 'PodOOMKilled', 0, instance, label_set, sampled_at, reading = 1
    FROM containers WHERE metric = 'kube_pod_container_status_last_terminated_reason'
           AND contains(labels, ',reason=OOMKilled,')
)
SELECT alertname, instance, label_set, active_at, max(sampled_at) AS last_at,
       min(sampled_at) FILTER (sampled_at >= active_at + to_seconds(hold)) AS fired_at
FROM (SELECT *, min(sampled_at) OVER (PARTITION BY alertname, instance, label_set, run) AS active_at
      FROM (SELECT *, count(*) FILTER (met IS NOT TRUE) OVER series AS run
            FROM judged WINDOW series AS (PARTITION BY alertname, instance, label_set ORDER BY sampled_at))
      WHERE met)
GROUP BY alertname, instance, label_set, active_at
