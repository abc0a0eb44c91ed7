-- The outcome of each webhook call.
WITH triggers AS (
    SELECT webhook_id, count(*)::INT AS n_firing, string_agg(alertname, ',' ORDER BY place) AS alert_names,
           coalesce(arg_min(meaning, place), 'performance_degradation') AS trigger_reason,
           arg_max(value, place) FILTER (meaning = 'recall_drop') AS current_recall,
           arg_max(value, place) FILTER (meaning = 'drift_alert') AS drift_score
    FROM firing_alerts GROUP BY webhook_id
)
SELECT webhook_id, CASE WHEN n_firing > 0 THEN 'dispatch' WHEN len(json_keys(document)) > 0 THEN 'skipped'
       ELSE 'invalid' END
           AS outcome,
       n_firing, alert_names, trigger_reason, current_recall, drift_score
FROM webhook_calls LEFT JOIN triggers USING (webhook_id)
