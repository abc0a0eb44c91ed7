-- Percentiles interpolated in cumulative buckets.
WITH buckets AS (
    SELECT {'metric': metric, 'instance': instance, 'other_labels': trim(regexp_replace(labels, ',le=[^,]*', ''), ','),
            'window_start': time_bucket(INTERVAL 5 MINUTE, sampled_at)} AS histogram,
           regexp_extract(labels, ',le=([^,]*),', 1)::DOUBLE AS bound, sum(step) AS n
    FROM samples WHERE ends_with(metric, '_bucket') GROUP BY ALL
),
raised AS (SELECT histogram, bound, max(n) OVER (PARTITION BY histogram ORDER BY bound) AS n FROM buckets),
spans AS (
    SELECT *, lag(bound, 1, 0) OVER w AS low, lag(n, 1, 0) OVER w AS below,
           max(n) FILTER (isinf(bound)) OVER (PARTITION BY histogram) AS total,
           unnest([10, 25, 50, 75, 90, 95, 99]) AS pct
    FROM raised WINDOW w AS (PARTITION BY histogram ORDER BY bound)
),
estimates AS (
    SELECT histogram, total, pct,
           arg_min(if(isinf(bound), low, low + (bound - low) * (total * pct / 100 - below) / (n - below)), bound)
               FILTER (total <> 0 AND n >= total * pct / 100) AS x
    FROM spans GROUP BY histogram, total, pct
)
SELECT unnest(histogram), total, p[1] AS p10, p[2] AS p25, p[3] AS p50, p[4] AS p75, p[5] AS p90, p[6] AS p95,
       p[7] AS p99
FROM (SELECT histogram, total, list(x ORDER BY pct) AS p FROM estimates GROUP BY ALL)
