-- The hourly stability index over the transactions' own bins.
WITH bins AS (
    SELECT feature, bin_no, if(bin_no = 0, '-inf'::DOUBLE, low + bin_no * width) AS start,
           if(bin_no = 9, 'inf'::DOUBLE, low + (bin_no + 1) * width) AS stop
    FROM (SELECT feature, unnest(range(10)) AS bin_no, min(value) AS low, (max(value) - min(value)) / 10 AS width
          FROM baseline_values GROUP BY feature)
),
expected AS (
    SELECT feature, bin_no, avg((value >= start AND value < stop)::INT) + 1e-8 AS e
    FROM baseline_values JOIN bins USING (feature) GROUP BY feature, bin_no
),
busy_hours AS (
    SELECT prediction_id, model_id, date_trunc('hour', predicted_at) AS hour_start
    FROM timely QUALIFY count(*) OVER (PARTITION BY model_id, hour_start) >= 100
),
actual AS (
    SELECT model_id, hour_start, feature, bin_no, count(*) AS n_values,
           avg((value >= start AND value < stop)::INT) + 1e-8 AS a
    FROM busy_hours JOIN live_values USING (prediction_id) JOIN bins USING (feature)
    GROUP BY model_id, hour_start, feature, bin_no
)
SELECT model_id, hour_start, feature, n_values, sum((a - e) * ln(a / e)) AS psi_frozen, psi_frozen > 0.2 AS drifted
FROM actual JOIN expected USING (feature, bin_no) WHERE n_values > 50 GROUP BY model_id, hour_start, feature, n_values
