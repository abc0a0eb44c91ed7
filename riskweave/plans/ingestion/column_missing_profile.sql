-- Missing cells per column of the merged table.
SELECT column_name, column_no, CASE WHEN is_numeric THEN 'numeric' ELSE 'categorical' END AS type_class,
       count(*) FILTER (is_missing) AS n_missing, 100 * n_missing / count(*) AS missing_pct,
       10 * n_missing > 9 * count(*) AS too_sparse
FROM cells GROUP BY column_name, column_no, is_numeric
