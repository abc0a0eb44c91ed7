-- The score of each item of the valid batch requests.
SELECT request_id, item_no, transaction_id, batch_size, fraud_probability, is_fraud, confidence
FROM item_scores WHERE endpoint = '/predict/batch'
