-- Firing alerts per environment, day and name.
SELECT environment, date_trunc('day', received_at)::TIMESTAMP AS day_start, alertname, count(*) AS n_alerts,
       count(DISTINCT webhook_id) AS n_webhooks, max(received_at) AS last_received_at
FROM firing_alerts GROUP BY ALL
