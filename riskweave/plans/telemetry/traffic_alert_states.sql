-- Episodes of low prediction volume and of many server errors.
WITH requests AS (
    SELECT instance, sampled_at, t, sum(step) AS n,
           sum(if(regexp_matches(labels, ',status_code=5[^,]{2},'), step, 0)) AS errors
    FROM samples WHERE metric = 'fraud_api_requests_total' GROUP BY ALL
),
judged AS (
    SELECT 'FraudPredictionVolumeDrop' AS alertname, 300 AS hold, instance, label_set, sampled_at,
           sum(step) OVER (PARTITION BY instance, label_set ORDER BY t RANGE 299999999 PRECEDING) / 300 < 0.1 AS met
    FROM samples WHERE metric = 'fraud_predictions_total'
    UNION ALL
    SELECT 'APIHighErrorRate', 180, instance, '', sampled_at, sum(errors) OVER w / nullif(sum(n) OVER w, 0) > 0.05
    FROM requests WINDOW w AS (PARTITION BY instance ORDER BY t RANGE 299999999 PRECEDING)
)
SELECT alertname, instance, label_set, active_at, max(sampled_at) AS last_at,
       min(sampled_at) FILTER (sampled_at >= active_at + to_seconds(hold)) AS fired_at
FROM (SELECT *, min(sampled_at) OVER (PARTITION BY alertname, instance, label_set, run) AS active_at
      FROM (SELECT *, count(*) FILTER (met IS NOT TRUE) OVER series AS run
            FROM judged WINDOW series AS (PARTITION BY alertname, instance, label_set ORDER BY sampled_at))
      WHERE met)
GROUP BY alertname, instance, label_set, active_at
