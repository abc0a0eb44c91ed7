-- Percentiles interpolated in each trailing window's cumulative buckets.
WITH buckets AS (
    SELECT model_id, date_trunc('minute', predicted_at + INTERVAL '59.999999 seconds') + to_minutes(i) AS as_of, bound,
           count(*) FILTER (amount <= bound) AS n, count(*) AS n_amounts
    FROM predictions, range(10) steps(i),
         unnest([1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000, 'inf'::DOUBLE]) bounds(bound)
    WHERE amount IS NOT NULL GROUP BY ALL
),
found AS (
    SELECT model_id, as_of, n_amounts, pct,
           arg_min(if(isinf(bound), 10000, low + (bound - low) * (n_amounts * pct / 100 - below) / (n - below)), bound)
               AS value
    FROM (SELECT *, lag(bound, 1, 0) OVER w AS low, lag(n, 1, 0) OVER w AS below
          FROM buckets WINDOW w AS (PARTITION BY model_id, as_of ORDER BY bound)), unnest([25, 50, 75, 95]) shares(pct)
    WHERE 100 * n >= pct * n_amounts GROUP BY ALL
)
SELECT model_id, as_of, n_amounts, max(value) FILTER (pct = 25) AS p25, max(value) FILTER (pct = 50) AS p50,
       max(value) FILTER (pct = 75) AS p75, max(value) FILTER (pct = 95) AS p95
FROM found GROUP BY ALL
