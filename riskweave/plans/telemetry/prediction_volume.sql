-- Predictions and the flagged share per hour.
SELECT date_trunc('hour', sampled_at) AS hour_start, sum(step) AS n_predictions,
       sum(if(contains(labels, ',prediction=fraud,'), step, 0)) AS n_flagged,
       n_flagged / nullif(n_predictions, 0) AS flagged_share
FROM samples WHERE metric = 'fraud_predictions_total' GROUP BY hour_start
