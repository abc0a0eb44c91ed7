-- Each notification is the group's first firing event at least a repeat interval after the one before.
WITH RECURSIVE firing AS (
    SELECT *, dense_rank() OVER (ORDER BY environment, alertname, severity, team) AS group_no
    FROM routed_events WHERE status = 'firing'
),
sent AS (
    SELECT group_no, first(event_id ORDER BY sent_at, event_id) AS event_id, min(sent_at) AS last_sent,
           1::BIGINT AS notification_no
    FROM firing GROUP BY group_no
    UNION ALL
    SELECT group_no, first(f.event_id ORDER BY sent_at, f.event_id), min(sent_at), notification_no + 1
    FROM sent JOIN firing f USING (group_no) WHERE sent_at >= last_sent + to_minutes(repeat_minutes)
    GROUP BY group_no, notification_no
)
SELECT event_id, environment, alertname, severity, team, sent_at, repeat_minutes, notification_no
FROM sent JOIN firing USING (event_id)
