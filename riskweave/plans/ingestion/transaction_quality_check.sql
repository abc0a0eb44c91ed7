-- The quality verdict on the transactions.
SELECT *, concat_ws(',', if(fraud_rate < 0.001, 'rate_low', NULL), if(fraud_rate > 0.5, 'rate_high', NULL),
                    if(n_bad_amounts > 0, 'bad_amount', NULL)) AS errors,
       errors = '' AS passed, missing_share > 0.5 AS missing_warning
FROM (SELECT count(DISTINCT transaction_id) AS n_rows, avg(label) AS fraud_rate,
             (SELECT count(*) FROM card_transactions WHERE transaction_amt <= 0) AS n_bad_amounts,
             avg(is_missing::INT) AS missing_share
      FROM cells WHERE column_name IN (SELECT column_name FROM (DESCRIBE card_transactions)))
