-- Processor and memory use per node and scrape.
WITH idle AS (
    SELECT instance, sampled_at, sum(step) OVER w / nullif(sum(gap_seconds) OVER w, 0) AS rate
    FROM samples WHERE metric = 'node_cpu_seconds_total' AND contains(labels, ',mode=idle,')
    WINDOW w AS (PARTITION BY instance, label_set ORDER BY t RANGE 119999999 PRECEDING)
),
memory_use AS (
    SELECT instance, sampled_at, 100 * (1 - a.reading / nullif(b.reading, 0)) AS memory_pct
    FROM samples a JOIN samples b USING (instance, label_set, sampled_at)
    WHERE label_set = '' AND a.metric = 'node_memory_MemAvailable_bytes' AND b.metric = 'node_memory_MemTotal_bytes'
)
SELECT *, CASE WHEN round(cpu_pct, 6) >= 90 THEN 'red' WHEN round(cpu_pct, 6) >= 70 THEN 'yellow'
               WHEN cpu_pct IS NOT NULL THEN 'green' END AS cpu_band,
       CASE WHEN round(memory_pct, 6) >= 90 THEN 'red' WHEN round(memory_pct, 6) >= 75 THEN 'yellow'
            WHEN memory_pct IS NOT NULL THEN 'green' END AS memory_band
FROM (SELECT instance, sampled_at, 100 - 100 * avg(rate) AS cpu_pct FROM idle GROUP BY ALL)
LEFT JOIN memory_use USING (instance, sampled_at)
