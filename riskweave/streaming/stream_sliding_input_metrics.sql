-- Input figures per model and sliding hour.
SELECT model_id, date_trunc('minute', predicted_at) - to_minutes(back) AS window_start, count(*) AS n_predictions,
       count(*) FILTER (prob >= 0.5) AS n_flagged, avg(amount) AS amount_mean, avg(n_missing) / 13 AS missing_rate
FROM (SELECT *, unnest(range(60)) AS back FROM timely) GROUP BY ALL
