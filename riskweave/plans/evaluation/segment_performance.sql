-- Test figures per product and device.
WITH segmented AS (
    SELECT model_name, coalesce(product_cd, 'unknown') AS product_cd, coalesce(device_type, 'unknown') AS device_type,
           s.is_fraud AS y, score, transaction_amt
    FROM scores s LEFT JOIN card_transactions USING (transaction_id) LEFT JOIN txn_identity USING (transaction_id)
    WHERE fold = 'test'
)
SELECT model_name, product_cd, device_type,
       count(*) FILTER (y = 1 AND score >= 0.5) AS tp, count(*) FILTER (y = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (y = 0 AND score < 0.5) AS tn, count(*) FILTER (y = 1 AND score < 0.5) AS fn,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc_roc,
       (500 * fn + 10 * fp)::DOUBLE AS total_cost,
       coalesce(sum(transaction_amt) FILTER (y = 1 AND score < 0.5 AND isfinite(transaction_amt)), 0) AS missed_amount
FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
      FROM segmented WINDOW w AS (PARTITION BY model_name, product_cd, device_type ORDER BY score))
GROUP BY model_name, product_cd, device_type
