-- Weekly test figures, and the drift of each week's scores from the validation scores.
WITH weekly AS (
    SELECT model_name, week_no, is_fraud AS y, score, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM scores JOIN placement USING (transaction_id) WHERE fold = 'test'
    WINDOW w AS (PARTITION BY model_name, week_no ORDER BY score)
),
sides AS (
    SELECT model_name, week_no, score AS value, true AS is_new FROM weekly
    UNION ALL
    SELECT model_name, week_no, score, false
    FROM (SELECT DISTINCT model_name, week_no FROM weekly) JOIN scores USING (model_name) WHERE fold = 'val'
),
ranged AS (
    SELECT *, min(value) OVER w AS low, (max(value) OVER w - min(value) OVER w) / 10 AS width,
           count(*) FILTER (is_new) OVER w AS n_new, count(*) FILTER (NOT is_new) OVER w AS n_old
    FROM sides WINDOW w AS (PARTITION BY model_name, week_no)
),
drift AS (
    SELECT model_name, week_no, n_new, sum((a - e) * ln(a / e)) AS psi
    FROM (SELECT model_name, week_no, n_new, count(*) FILTER (is_new) / nullif(n_new, 0) + 1e-8 AS a,
                 count(*) FILTER (NOT is_new) / nullif(n_old, 0) + 1e-8 AS e
          FROM (SELECT *, len(list_filter(range(1, 10), lambda i: low + i * width <= value)) AS bin_no FROM ranged)
          GROUP BY model_name, week_no, n_new, n_old, bin_no)
    GROUP BY ALL
)
SELECT model_name, week_no, count(*) AS n_rows, avg((score >= 0.5)::INT) FILTER (y = 1) AS recall,
       (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc_roc, psi AS score_psi,
       coalesce(psi > 0.20 OR recall < 0.75, false) AS retrain_needed
FROM weekly JOIN drift USING (model_name, week_no) GROUP BY model_name, week_no, psi
