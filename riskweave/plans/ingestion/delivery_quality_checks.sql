-- The quality verdict on each delivered file.
SELECT *, concat_ws(',', CASE WHEN fraud_rate < 0.001 THEN 'rate_low' END,
       CASE WHEN fraud_rate > 0.5 THEN 'rate_high' END,
                    CASE WHEN n_bad_amounts > 0 THEN 'bad_amount' END) AS errors,
       errors = '' AS passed, coalesce(missing_share > 0.5, false) AS missing_warning
FROM (SELECT delivery_id, count(DISTINCT line_no) AS n_rows, avg(number) FILTER (name = 'is_fraud') AS fraud_rate,
             count(*) FILTER (name = 'transaction_amt' AND number <= 0) AS n_bad_amounts,
             (count(name) - count(text)) / nullif(count(name), 0) AS missing_share
      FROM delivery_headers LEFT JOIN delivery_fields USING (delivery_id) GROUP BY delivery_id)
