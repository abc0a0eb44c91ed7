-- The route of each event.
SELECT event_id, route_name, receiver, wait_seconds, repeat_minutes,
       NOT (status = 'resolved' AND receiver = 'retrain') AS delivered
FROM routed_events
