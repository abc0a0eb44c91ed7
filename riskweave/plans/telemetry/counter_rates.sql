-- Trailing increases and rates of every counter.
SELECT metric, instance, label_set, sampled_at, sum(step) OVER (series RANGE 299999999 PRECEDING) AS increase_5m,
       sum(step) OVER (series RANGE 59999999 PRECEDING) / 60 AS rate_1m, increase_5m / 300 AS rate_5m,
       sum(step) OVER (series RANGE 599999999 PRECEDING) / 600 AS rate_10m
FROM samples WHERE ends_with(metric, '_total') WINDOW series AS (PARTITION BY metric, instance, label_set ORDER BY t)
