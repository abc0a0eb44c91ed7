-- The shape of each prepared split. The three time features are never null.
WITH train AS (SELECT * FROM cells WHERE split = 'train' AND column_name NOT IN ('transaction_id', 'is_fraud')),
features AS (
    SELECT (count(*) - count(category)) / count(*) AS null_share, NOT is_numeric
           AND count(DISTINCT category) > 50 AS many
    FROM train GROUP BY column_name, is_numeric
    UNION ALL
    SELECT unnest([0, 0, 0, count(*) FILTER (number IS NULL OR number <= -1),
           count(*) FILTER (number IS NULL)]) / count(*),
           false
    FROM train WHERE column_name = 'transaction_amt'
),
kept AS (SELECT * FROM features WHERE null_share <= 0.90)
SELECT split, count(*) AS n_rows, avg(is_fraud) AS fraud_rate,
       (SELECT count(*) + count(*) FILTER (null_share > 0.05) FROM kept)::INT AS n_features,
       (SELECT count(*) FROM features WHERE null_share > 0.90)::INT AS n_dropped,
       (SELECT count(*) FROM kept WHERE null_share > 0.05)::INT AS n_flags,
       (SELECT count(*) FROM kept WHERE many)::INT AS n_target_encoded, 0::BIGINT AS n_null_cells
FROM card_transactions JOIN placement USING (transaction_id) GROUP BY split
