-- Statistics of the merged table. A CSV file cannot tell empty text from null.
SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM merged_columns) AS n_cols,
       count(*) FILTER (is_fraud = 1) AS fraud_count, count(*) FILTER (is_fraud = 0) AS non_fraud_count,
       avg(is_fraud) AS fraud_rate,
       count(*) FILTER (transaction_id IN (SELECT transaction_id FROM txn_identity)) AS n_with_identity,
       (SELECT avg((is_missing OR category IS NOT DISTINCT FROM '')::INT) FROM cells) AS missing_share,
       (SELECT count(*)::INT FROM merged_columns WHERE is_numeric) AS n_numeric_cols,
       (SELECT count(*)::INT FROM merged_columns WHERE NOT is_numeric) AS n_categorical_cols
FROM card_transactions
