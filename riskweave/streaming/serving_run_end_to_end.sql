-- Every counter at every minute in which a request came.
WITH calls AS (
    SELECT * FROM request_verdicts WHERE endpoint IN ('/predict', '/predict/batch')
),
series AS (
    SELECT 'fraud_api_requests_total' AS metric,
           'endpoint=' || path || ',method=POST,status_code=' || status AS label_set, received_at,
           endpoint = path AND (reject_reason IS NULL) = (status = 200) AS counted
    FROM calls, unnest(['/predict', '/predict/batch']) paths(path), unnest([200, 422]) statuses(status)
    UNION ALL
    SELECT 'fraud_predictions_total', 'prediction=' || verdict, calls.received_at, is_fraud = (verdict = 'fraud')
    FROM calls LEFT JOIN item_scores USING (request_id), unnest(['fraud', 'non_fraud']) verdicts(verdict)
    UNION ALL
    SELECT 'fraud_prediction_confidence_bucket', 'le=' || le, calls.received_at, p <= le::DOUBLE
    FROM calls LEFT JOIN item_scores USING (request_id),
         unnest(['0.0', '0.1', '0.2', '0.3', '0.4', '0.5', '0.6', '0.7', '0.8', '0.9', '1.0', '+Inf']) bounds(le)
)
SELECT metric, label_set, sampled_at,
       (sum(n) OVER (PARTITION BY metric, label_set ORDER BY sampled_at))::DOUBLE AS reading
FROM (SELECT metric, label_set, date_trunc('minute', received_at + INTERVAL '59.999999 seconds') AS sampled_at,
             count(*) FILTER (counted) AS n
      FROM series GROUP BY ALL)
