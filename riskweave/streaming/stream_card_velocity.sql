-- Activity per card and sliding hour.
SELECT card1, time_bucket(INTERVAL 15 MINUTE, predicted_at) - to_minutes(back) AS window_start, count(*) AS tx_count,
       coalesce(sum(amount), 0) AS amount_sum, max(amount) AS amount_max
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely WHERE card1 IS NOT NULL) GROUP BY ALL
