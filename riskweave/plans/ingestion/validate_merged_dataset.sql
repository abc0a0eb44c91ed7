-- The verdict on the merged table, with its shape and missingness.
WITH per_column AS (
    SELECT column_name, column_no, is_numeric, 100 * avg(is_missing::INT) AS pct FROM cells GROUP BY ALL
),
labels AS (
    SELECT concat_ws(',', CASE WHEN count(is_fraud) < count(*) THEN 'null_label' END,
                     CASE WHEN bool_or(is_fraud NOT IN (0, 1)) THEN 'bad_label' END,
                     CASE WHEN avg(is_fraud) < 0.001 THEN 'rate_low' END,
                     CASE WHEN avg(is_fraud) > 0.5 THEN 'rate_high' END,
                     CASE WHEN count(*) < 10000 THEN 'too_few_rows' END) AS errors,
           count(*) AS n_rows, avg(is_fraud) AS fraud_rate
    FROM merged
)
SELECT CASE WHEN errors = '' THEN 'PASS' ELSE 'FAIL' END AS status, errors, n_rows,
       (SELECT count(*)::INT FROM per_column) AS n_cols, fraud_rate,
       (SELECT avg(pct) FROM per_column) AS overall_missing_pct,
       (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_no), '') FROM per_column WHERE round(pct, 2) > 90)
           AS high_missing_columns,
       (SELECT count(*)::INT FROM per_column WHERE is_numeric) AS n_numeric,
       (SELECT count(*)::INT FROM per_column WHERE NOT is_numeric) AS n_categorical
FROM labels
