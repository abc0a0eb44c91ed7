-- The stability index of every numeric feature between the eras.
WITH features AS (
    SELECT column_name AS feature, number AS value, era = 'late' AS is_new
    FROM cells WHERE is_numeric AND column_name NOT IN ('transaction_id', 'is_fraud', 'transaction_dt')
),
sides AS (SELECT * FROM features WHERE value IS NOT NULL),
ranged AS (
    SELECT *, min(value) OVER w AS low, (max(value) OVER w - min(value) OVER w) / 10 AS width,
           count(*) FILTER (is_new) OVER w AS n_new, count(*) FILTER (NOT is_new) OVER w AS n_old
    FROM sides WINDOW w AS (PARTITION BY feature)
),
drift AS (
    SELECT feature, n_new, sum((a - e) * ln(a / e)) AS psi
    FROM (SELECT feature, n_new, count(*) FILTER (is_new) / nullif(n_new, 0) + 1e-8 AS a,
                 count(*) FILTER (NOT is_new) / nullif(n_old, 0) + 1e-8 AS e
          FROM (SELECT *, len(list_filter(range(1, 10), lambda i: low + i * width <= value)) AS bin_no FROM ranged)
          GROUP BY feature, n_new, n_old, bin_no)
    GROUP BY ALL
)
SELECT feature, count(value) FILTER (NOT is_new) AS n_early, count(value) FILTER (is_new) AS n_late, psi,
       CASE WHEN psi > 0.5 THEN 'severe' WHEN psi > 0.2 THEN 'significant' WHEN psi >= 0.1 THEN 'monitor'
            WHEN psi < 0.1 THEN 'stable' END AS band,
       coalesce(psi > 0.1, false) AS drifted
FROM features LEFT JOIN drift USING (feature) GROUP BY feature, psi
