-- The decision on each call with a firing alert.
SELECT *, recall_used < 0.75 OR drift_used > 0.2 AS should_retrain,
       concat_ws(',', if(recall_used < 0.75, 'recall', NULL), if(drift_used > 0.2, 'psi', NULL)) AS reasons
FROM (SELECT webhook_id, environment, received_at,
             coalesce(arg_max(round(value, 4), place) FILTER (meaning = 'recall_drop'), 0.5) AS recall_used,
             coalesce(arg_max(round(value, 4), place) FILTER (meaning = 'drift_alert'), 0.3) AS drift_used
      FROM firing_alerts GROUP BY ALL)
