-- Counts per model, verdict and minute.
SELECT *, (sum(n_predictions) OVER (PARTITION BY model_id, prediction ORDER BY minute_start))::BIGINT AS running_total
FROM (SELECT model_id, if(prob >= 0.5, 'fraud', 'non_fraud') AS prediction,
             date_trunc('minute', predicted_at) AS minute_start, count(*) AS n_predictions
      FROM timely GROUP BY ALL)
