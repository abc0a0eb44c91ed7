-- Class sizes and row weights in the training split.
SELECT is_fraud, n_rows, n_rows / total AS share,
       CASE WHEN is_fraud = 1 THEN (total - n_rows) / n_rows ELSE 1 END AS class_weight,
       CASE WHEN is_fraud = 1 THEN 3 * (total - n_rows) / n_rows ELSE 1 END AS cost_weight,
       total / (2 * n_rows) AS balanced_weight
FROM (SELECT is_fraud, count(*) AS n_rows, sum(count(*)) OVER () AS total
      FROM card_transactions JOIN placement USING (transaction_id)
      WHERE split = 'train' AND is_fraud IN (0, 1) GROUP BY is_fraud)
