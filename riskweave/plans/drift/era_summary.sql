-- The size and level of each era.
SELECT era, count(*) AS n_rows, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
       avg(is_fraud) AS fraud_rate, avg(transaction_amt) FILTER (isfinite(transaction_amt)) AS amount_mean
FROM card_transactions JOIN placement USING (transaction_id) GROUP BY ALL
