-- Each flight is clipped to the minutes that it overlaps. A peak is reached at the start of some clipped flight.
WITH minutes AS (
    SELECT model_id, date_trunc('minute', predicted_at) AS minute_start, count(*) AS n_predictions
    FROM predictions GROUP BY ALL
),
clipped AS (
    SELECT model_id, minute_start, prediction_id,
           greatest(epoch_us(predicted_at) - round(latency_seconds * 1e6), epoch_us(minute_start)) AS began,
           least(epoch_us(predicted_at), epoch_us(minute_start) + 60000000) AS ended
    FROM minutes JOIN predictions USING (model_id) WHERE isfinite(latency_seconds) AND began < ended
),
levels AS (
    SELECT model_id, minute_start, a.ended - a.began AS busy, count(*) AS level
    FROM clipped a JOIN clipped b USING (model_id, minute_start)
    WHERE b.began <= a.began AND a.began < b.ended GROUP BY model_id, minute_start, a.prediction_id, busy
)
SELECT model_id, minute_start, n_predictions, coalesce(max(level), 0) AS peak_in_flight,
       coalesce(sum(busy), 0) / 6e7 AS mean_in_flight
FROM minutes LEFT JOIN levels USING (model_id, minute_start) GROUP BY ALL
