-- Each model's gauges over the hour before its latest prediction.
WITH recent AS (
    SELECT *, max(predicted_at) OVER (PARTITION BY model_id) AS as_of
    FROM predictions QUALIFY predicted_at > as_of - INTERVAL 1 HOUR
),
labels AS (
    SELECT prediction_id, last(is_fraud ORDER BY labelled_at, feedback_id) AS y
    FROM recent JOIN label_feedback USING (prediction_id) WHERE is_fraud IN (0, 1) AND labelled_at <= as_of GROUP BY ALL
),
sides AS (
    SELECT model_id, amount AS value, true AS is_new FROM recent WHERE amount IS NOT NULL
    UNION ALL
    SELECT model_id, value, false FROM (SELECT DISTINCT model_id FROM recent)
                                        JOIN baseline_values ON feature = 'transaction_amt'
),
ranged AS (
    SELECT *, min(value) OVER w AS low, (max(value) OVER w + 1e-8 - min(value) OVER w) / 10 AS width,
           count(*) FILTER (is_new) OVER w AS n_new, count(*) FILTER (NOT is_new) OVER w AS n_old
    FROM sides WINDOW w AS (PARTITION BY model_id)
),
drift AS (
    SELECT model_id, n_new, sum((a - e) * ln(a / e)) AS psi
    FROM (SELECT model_id, n_new, count(*) FILTER (is_new) / nullif(n_new, 0) + 1e-8 AS a,
                 count(*) FILTER (NOT is_new) / nullif(n_old, 0) + 1e-8 AS e
          FROM (SELECT *, len(list_filter(range(1, 10), lambda i: low + i * width <= value)) AS bin_no FROM ranged)
          GROUP BY model_id, n_new, n_old, bin_no)
    GROUP BY ALL
)
SELECT model_id, as_of, count(*) AS n_predictions, avg(amount) AS amount_mean, avg(n_missing) / 13 AS missing_rate,
       count(y) AS n_labelled,
       if(n_labelled >= 50 AND sum(y) > 0, count(*) FILTER (y = 1 AND prob >= 0.5) / (sum(y) + 1e-8), NULL) AS recall,
       if(n_labelled >= 50 AND sum(y) > 0, count(*) FILTER (y = 0 AND prob >= 0.5) / (sum(1 - y) + 1e-8), NULL) AS fpr,
       if(n_predictions >= 100, psi, NULL) AS amount_psi
FROM recent LEFT JOIN labels USING (prediction_id) LEFT JOIN drift USING (model_id) GROUP BY model_id, as_of, psi
