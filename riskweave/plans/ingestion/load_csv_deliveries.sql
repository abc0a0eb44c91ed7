-- The newest acceptable line of each transaction.
SELECT * FROM (
    SELECT max(whole) FILTER (name = 'transaction_id') AS transaction_id, delivery_id, line_no,
           TRY_CAST(max(whole) FILTER (name = 'is_fraud') AS INT) AS is_fraud,
           max(whole) FILTER (name = 'transaction_dt') AS transaction_dt,
           max(number) FILTER (name = 'transaction_amt') AS transaction_amt,
           max(text) FILTER (name = 'product_cd') AS product_cd, max(whole) FILTER (name = 'card1') AS card1,
           max(text) FILTER (name = 'p_emaildomain') AS p_emaildomain
    FROM delivery_fields GROUP BY delivery_id, line_no
    HAVING bool_or(name = 'transaction_amt' AND (text IS NULL OR number BETWEEN 0.01 AND 50000))
       AND NOT bool_or(name = 'card1' AND text IS NOT NULL AND whole IS NULL))
WHERE transaction_id IS NOT NULL AND transaction_dt IS NOT NULL AND is_fraud IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC, line_no DESC) = 1
