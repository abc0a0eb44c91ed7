-- The hourly level and band of each gauge.
WITH scales (metric, first_step, second_step, bottom, top) AS (
    VALUES ('fraud_model_recall', 0.70, 0.80, 'red', 'green'),
           ('fraud_false_positive_rate', 0.10, 0.15, 'green', 'red'),
           ('fraud_feature_psi_score', 0.10, 0.20, 'green', 'red'),
           ('fraud_drifted_features_count', 3, 10, 'green', 'red'),
           ('fraud_input_missing_rate', 0.05, 0.15, 'green', 'red')
)
SELECT metric, instance, label_set, date_trunc('hour', sampled_at) AS hour_start, arg_max(reading, t) AS last_reading,
       avg(reading) AS mean_reading, arg_max(colour, t) AS band, count(*) FILTER (colour = 'red') AS n_red
FROM (SELECT *, CASE WHEN reading >= second_step THEN top WHEN reading >= first_step THEN 'yellow' ELSE bottom END
             AS colour
      FROM samples JOIN scales USING (metric))
GROUP BY ALL
