-- The firing events that no active critical alert silences.
SELECT event_id, sent_at, environment, alertname, instance, severity
FROM routed_events
WHERE status = 'firing' AND event_id NOT IN (
    SELECT w.event_id
    FROM routed_events w JOIN routed_events c USING (environment, alertname)
    WHERE w.severity = 'warning' AND c.severity = 'critical' AND c.sent_at <= w.sent_at
    GROUP BY w.event_id, w.sent_at, c.instance
    HAVING last(c.status ORDER BY c.sent_at, c.event_id) = 'firing' AND max(c.sent_at) > w.sent_at - INTERVAL 5 MINUTE)
