-- Notifications every half hour within each firing run, and retrains at most every twelve hours per instance.
WITH RECURSIVE firing AS (
    SELECT alertname, instance, label_set, active_at, sampled_at, reading, trigger_reason
    FROM gauge_states
    JOIN (VALUES ('FraudRecallCritical', 'recall_drop'), ('DataDriftDetected', 'drift_alert'),
                 ('DataDriftCritical', 'drift_alert'), ('FraudAPIDown', 'performance_degradation'))
         reasons (alertname, trigger_reason) USING (alertname)
    WHERE fires
),
sent AS (
    SELECT alertname, instance, label_set, active_at, min(sampled_at) AS sampled_at FROM firing GROUP BY ALL
    UNION ALL
    SELECT alertname, instance, label_set, active_at, min(f.sampled_at)
    FROM sent s JOIN firing f USING (alertname, instance, label_set, active_at)
    WHERE f.sampled_at >= s.sampled_at + INTERVAL 30 MINUTE GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instance ORDER BY sampled_at, alertname, label_set) AS place
    FROM sent NATURAL JOIN firing
),
granted AS (
    SELECT instance, place, sampled_at AS granted_at FROM numbered WHERE place = 1
    UNION ALL
    SELECT instance, min(n.place), min(sampled_at)
    FROM granted JOIN numbered n USING (instance) WHERE sampled_at >= granted_at + INTERVAL 12 HOUR GROUP BY ALL
)
SELECT alertname, instance, label_set, sampled_at AS notified_at, reading, trigger_reason,
       granted_at IS NOT NULL AS retrain
FROM numbered LEFT JOIN granted USING (instance, place)
