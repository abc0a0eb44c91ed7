-- The smoothed training fraud rate of each high-cardinality cell.
WITH encoded_columns AS (
    SELECT column_name, avg(label) AS prior FROM cells WHERE split = 'train' GROUP BY column_name, is_numeric
    HAVING column_name IN ('card1', 'addr1') OR (NOT is_numeric AND count(DISTINCT category) > 50)
),
seen AS (SELECT column_name, category, count(*) AS n, sum(label) AS frauds
         FROM cells WHERE split = 'train' GROUP BY ALL)
SELECT transaction_id, column_name, coalesce(n, 0) AS n_train,
       (coalesce(frauds, 0) + 10 * prior) / (n_train + 10) AS encoded
FROM cells JOIN encoded_columns USING (column_name) LEFT JOIN seen USING (column_name, category)
