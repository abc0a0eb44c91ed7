-- Drift of each model's latest inputs from the transactions.
WITH recent AS (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY predicted_at DESC, prediction_id DESC) <= 2000
),
models AS (
    SELECT model_id, count(*) AS n_recent, avg(n_missing) / 13 AS missing_rate
    FROM recent GROUP BY ALL HAVING n_recent >= 100
),
sides AS (
    SELECT model_id, feature, value, true AS is_new FROM recent JOIN live_values USING (prediction_id)
    UNION ALL SELECT model_id, feature, value, false FROM models, baseline_values
),
ranged AS (
    SELECT *, min(value) OVER w AS low, (max(value) OVER w + 1e-8 - min(value) OVER w) / 10 AS width,
           count(*) FILTER (is_new) OVER w AS n_new, count(*) FILTER (NOT is_new) OVER w AS n_old
    FROM sides WINDOW w AS (PARTITION BY model_id, feature)
),
drift AS (
    SELECT model_id, feature, n_new, sum((a - e) * ln(a / e)) AS psi
    FROM (SELECT model_id, feature, n_new, count(*) FILTER (is_new) / nullif(n_new, 0) + 1e-8 AS a,
                 count(*) FILTER (NOT is_new) / nullif(n_old, 0) + 1e-8 AS e
          FROM (SELECT *, len(list_filter(range(1, 10), lambda i: low + i * width <= value)) AS bin_no FROM ranged)
          GROUP BY model_id, feature, n_new, n_old, bin_no)
    GROUP BY ALL
)
SELECT model_id, n_recent, max(psi) FILTER (n_new > 50) AS max_psi,
       (count(*) FILTER (n_new > 50 AND psi > 0.2))::INT AS n_drifted,
       avg(psi) FILTER (n_new > 50 AND feature LIKE 'card%') AS card_psi,
       max(psi) FILTER (feature = 'transaction_amt') AS amount_psi, missing_rate
FROM models LEFT JOIN drift USING (model_id) GROUP BY ALL
