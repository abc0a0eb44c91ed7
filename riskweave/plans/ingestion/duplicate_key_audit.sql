-- Repeated and conflicting keys per feed.
WITH keyed AS (
    SELECT 'card_transactions' AS table_name, transaction_id AS key, r::VARCHAR AS content FROM card_transactions r
    UNION ALL SELECT 'txn_identity', transaction_id, r::VARCHAR FROM txn_identity r
    UNION ALL SELECT 'prediction_log', prediction_id, r::VARCHAR FROM prediction_log r
    UNION ALL SELECT 'label_feedback', prediction_id, r::VARCHAR FROM label_feedback r
    UNION ALL SELECT 'score_requests', request_id, r::VARCHAR FROM score_requests r
),
per_key AS (SELECT table_name, key, count(*) AS n, count(DISTINCT content) AS versions FROM keyed GROUP BY ALL)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
       count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (versions > 1) AS n_conflicting_keys,
       coalesce(max(n), 0) AS max_rows_per_key, n_rows = n_keys AS is_unique
FROM (VALUES ('card_transactions', 'transaction_id'), ('txn_identity', 'transaction_id'),
             ('prediction_log', 'prediction_id'), ('label_feedback', 'prediction_id'),
             ('score_requests', 'request_id')) feeds (table_name, key_column)
LEFT JOIN per_key USING (table_name) GROUP BY table_name, key_column
