-- The samples at which a recall or drift alert starts or stops firing.
SELECT alertname, instance, label_set, sampled_at AS changed_at, if(fires, 'firing', 'resolved') AS status,
       if(fires, active_at, lag(active_at) OVER w) AS active_at, reading
FROM gauge_states WHERE metric IN ('fraud_model_recall', 'fraud_feature_psi_score')
WINDOW w AS (PARTITION BY alertname, instance, label_set ORDER BY t) QUALIFY fires <> lag(fires, 1, false) OVER w
