-- The transactions' violations of the packaged schema. Their columns are all present and typed.
WITH seen AS (
    SELECT column_name, low, high, null_limit, min(text::DOUBLE) FILTER (NOT is_missing) AS least_value,
           max(text::DOUBLE) FILTER (NOT is_missing) AS greatest_value, avg(is_missing::INT) AS null_share
    FROM cells JOIN (VALUES ('is_fraud', 0::DOUBLE, 1::DOUBLE, 0::DOUBLE), ('transaction_amt', 0.01, 50000, 0.01))
         rules (column_name, low, high, null_limit) USING (column_name)
    GROUP BY ALL
)
SELECT 'below_min' AS rule, column_name, least_value AS observed, low AS allowed FROM seen WHERE least_value < low
UNION ALL SELECT 'above_max', column_name, greatest_value, high FROM seen WHERE greatest_value > high
UNION ALL SELECT 'null_fraction', column_name, null_share, null_limit FROM seen WHERE null_share > null_limit
