-- Episodes of high latency and of low median probability.
WITH rules (alertname, metric, selector, le, seconds, direction, threshold, hold) AS (
    VALUES ('APIHighLatency', 'fraud_api_request_latency_seconds_bucket', ',endpoint=/predict,', '0.5', 300, -1, 0.95,
           300),
           ('APILatencyCritical', 'fraud_api_request_latency_seconds_bucket', ',endpoint=/predict,', '2.0', 300, -1,
                  0.99, 180),
           ('LowConfidencePredictions', 'fraud_prediction_confidence_bucket', ',', '0.3', 600, 1, 0.5, 600)
),
judged AS (
    SELECT DISTINCT alertname, hold, instance, sampled_at,
           sign(sum(if(contains(labels, ',le=' || le || ','), step, 0)) OVER w
                / nullif(sum(if(contains(labels, ',le=+Inf,'), step, 0)) OVER w, 0) - threshold) = direction AS met
    FROM samples JOIN rules USING (metric) WHERE contains(labels, selector)
    WINDOW w AS (PARTITION BY alertname, instance ORDER BY t RANGE seconds * 1000000 - 1 PRECEDING)
)
SELECT alertname, instance, active_at, max(sampled_at) AS last_at,
       min(sampled_at) FILTER (sampled_at >= active_at + to_seconds(hold)) AS fired_at
FROM (SELECT *, min(sampled_at) OVER (PARTITION BY alertname, instance, run) AS active_at
      FROM (SELECT *, count(*) FILTER (met IS NOT TRUE) OVER series AS run
            FROM judged WINDOW series AS (PARTITION BY alertname, instance ORDER BY sampled_at))
      WHERE met)
GROUP BY alertname, instance, active_at
