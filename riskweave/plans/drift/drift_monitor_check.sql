-- Each late week against the early era.
WITH weeks AS (SELECT week_no, count(*) AS n_rows FROM placement WHERE era = 'late' GROUP BY ALL),
watched AS (
    SELECT * FROM cells WHERE number IS NOT NULL AND column_no IN (
        SELECT column_no FROM merged_columns WHERE is_numeric AND column_no > 3 ORDER BY column_no LIMIT 30)
),
sides AS (
    SELECT week_no, column_no, number AS value, true AS is_new FROM watched WHERE era = 'late'
    UNION ALL SELECT weeks.week_no, column_no, number, false FROM watched JOIN weeks ON era = 'early'
),
ranged AS (
    SELECT *, min(value) OVER w AS low, (max(value) OVER w - min(value) OVER w) / 10 AS width,
           count(*) FILTER (is_new) OVER w AS n_new, count(*) FILTER (NOT is_new) OVER w AS n_old
    FROM sides WINDOW w AS (PARTITION BY week_no, column_no)
),
drift AS (
    SELECT week_no, column_no, n_new, sum((a - e) * ln(a / e)) AS psi
    FROM (SELECT week_no, column_no, n_new, count(*) FILTER (is_new) / nullif(n_new, 0) + 1e-8 AS a,
                 count(*) FILTER (NOT is_new) / nullif(n_old, 0) + 1e-8 AS e
          FROM (SELECT *, len(list_filter(range(1, 10), lambda i: low + i * width <= value)) AS bin_no FROM ranged)
          GROUP BY week_no, column_no, n_new, n_old, bin_no)
    GROUP BY ALL
)
SELECT week_no, n_rows, max(psi) AS max_psi, (count(*) FILTER (psi > 0.2))::INT AS n_drifted, n_drifted > 0 AS alert,
       coalesce(array_to_string(list(column_name ORDER BY round(psi, 12) DESC, column_no)[:10], ','), '')
              AS top_features
FROM weeks LEFT JOIN drift USING (week_no) LEFT JOIN merged_columns USING (column_no) GROUP BY week_no, n_rows
