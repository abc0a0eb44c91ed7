-- Firing episodes of the drift and recall alerts.
WITH linked AS (
    SELECT *, coalesce(lag(status) OVER w = 'firing' AND sent_at < lag(sent_at) OVER w + INTERVAL 5 MINUTE, false)
           AS follows,
           CASE WHEN lead(status) OVER w = 'resolved' AND lead(sent_at) OVER w < sent_at + INTERVAL 5 MINUTE
                THEN lead(sent_at) OVER w END AS resolved_at
    FROM routed_events WHERE status IN ('firing', 'resolved') AND regexp_matches(alertname, '^(DataDrift|FraudRecall)')
    WINDOW w AS (PARTITION BY environment, alertname, instance ORDER BY sent_at, event_id)
)
SELECT first(event_id ORDER BY sent_at, event_id) AS first_event_id, environment, alertname, instance,
       min(sent_at) AS started_at, coalesce(max(resolved_at), max(sent_at) + INTERVAL 5 MINUTE) AS ended_at,
       count(*) AS n_events, if(count(resolved_at) > 0, 'resolved', 'timeout') AS ending
FROM (SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY environment, alertname, instance ORDER BY sent_at,
             event_id)
                    AS episode
      FROM linked WHERE status = 'firing')
GROUP BY environment, alertname, instance, episode
