-- Cumulative buckets per model, hour and histogram.
WITH bounds AS (
    SELECT histogram, unnest(string_split(listed || ' +Inf', ' ')) AS le
    FROM (VALUES ('amount', '1 5 10 25 50 100 250 500 1000 2500 5000 10000'),
                 ('probability', '0.0 0.1 0.2 0.3 0.4 0.5 0.6 0.7 0.8 0.9 1.0'),
                 ('latency', '0.01 0.05 0.1 0.25 0.5 1.0 2.0 5.0')) lists (histogram, listed)
)
SELECT model_id, date_trunc('hour', predicted_at) AS hour_start, histogram, le,
       count(*) FILTER (x <= le::DOUBLE) AS n_at_most
FROM (UNPIVOT timely ON amount, prob AS probability, latency_seconds AS latency INTO NAME histogram VALUE x)
JOIN bounds USING (histogram) WHERE isfinite(x) GROUP BY model_id, hour_start, histogram, le
