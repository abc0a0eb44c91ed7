-- The state of every gauge rule at each sample that meets it.
SELECT alertname, instance, label_set, sampled_at, reading, severity, active_at, if(fires, 'firing', 'pending') AS state
FROM gauge_states WHERE met
