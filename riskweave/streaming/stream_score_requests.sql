-- The score of each valid single request.
SELECT request_id, received_at, transaction_id, fraud_probability, is_fraud, confidence
FROM item_scores WHERE endpoint = '/predict'
