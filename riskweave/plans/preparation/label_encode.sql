-- The code maps of the low-cardinality text columns.
SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code, n_rows,
       n_train
FROM (SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (split = 'train') AS n_train
      FROM cells WHERE NOT is_numeric AND category IS NOT NULL GROUP BY ALL)
QUALIFY count(*) FILTER (n_train > 0) OVER (PARTITION BY column_name) <= 50
