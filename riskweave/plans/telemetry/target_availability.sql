-- Uptime and outages per target. The samples of one outage have the same number of up samples before them.
WITH probes AS (
    SELECT *, count(*) FILTER (reading <> 0) OVER (PARTITION BY job, instance, label_set ORDER BY t) AS run
    FROM samples WHERE metric = 'up'
),
outages AS (SELECT job, instance, label_set, run, (max(t) - min(t)) / 1e6 AS seconds
            FROM probes WHERE reading = 0 GROUP BY ALL)
SELECT job, instance, label_set, n_samples, uptime_share, count(seconds) AS n_outages,
       count(*) FILTER (seconds >= 60) AS n_sustained, max(seconds) AS longest_outage_seconds, is_up
FROM (SELECT job, instance, label_set, count(*) AS n_samples, avg((reading <> 0)::INT) AS uptime_share,
             arg_max(reading, t) <> 0 AS is_up FROM probes GROUP BY ALL)
LEFT JOIN outages USING (job, instance, label_set) GROUP BY ALL
