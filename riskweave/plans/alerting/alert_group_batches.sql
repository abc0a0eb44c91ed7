-- One message per group and five minutes.
SELECT environment, alertname, severity, team, window_start, receiver, count(*) FILTER (status = 'firing') AS n_firing,
       count(*) FILTER (status = 'resolved') AS n_resolved,
       array_to_string(list(instance ORDER BY instance)[:room], ',') AS instances,
       greatest(count(*) - room, 0) AS n_truncated
FROM (SELECT environment, alertname, coalesce(severity, '') AS severity, coalesce(team, '') AS team,
             time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, receiver, if(receiver = 'retrain', 5, 10) AS room,
             instance, last(status ORDER BY sent_at, event_id) AS status
      FROM routed_events GROUP BY ALL)
WHERE status = 'firing' OR (status = 'resolved' AND receiver = 'log_only')
GROUP BY environment, alertname, severity, team, window_start, receiver, room
