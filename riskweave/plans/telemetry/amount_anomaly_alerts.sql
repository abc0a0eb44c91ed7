-- The hour's mean amount against the previous day's.
WITH levels AS (
    SELECT instance, label_set, sampled_at, avg(reading) OVER (series RANGE 3599999999 PRECEDING) AS mean_1h,
           avg(reading) OVER (series RANGE BETWEEN 172799999999 PRECEDING AND 86400000000 PRECEDING) AS mean_before,
           CASE WHEN mean_before > 0 THEN mean_1h / mean_before END AS level_ratio,
           coalesce(round(abs(level_ratio - 1), 6) > 0.5, false) AS met
    FROM samples WHERE metric = 'fraud_transaction_amount_mean'
    WINDOW series AS (PARTITION BY instance, label_set ORDER BY t)
),
runs AS (SELECT *, count(*) FILTER (NOT met) OVER (PARTITION BY instance, label_set ORDER BY sampled_at) AS run
         FROM levels)
SELECT * EXCLUDE (met, run),
       CASE WHEN NOT met THEN 'inactive'
            WHEN sampled_at >= min(sampled_at) OVER (PARTITION BY instance, label_set, run, met) + INTERVAL 30 MINUTE
            THEN 'firing' ELSE 'pending' END AS state
FROM runs
