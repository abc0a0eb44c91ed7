-- Transactions and live inputs side by side in ten bins.
WITH sides AS (
    SELECT feature, value, true AS is_live FROM live_values UNION ALL SELECT feature, value, false FROM baseline_values
),
bins AS (
    SELECT feature, unnest(range(10))::INT AS bin_no, min(value) AS low, (max(value) - min(value)) / 10 AS width,
           count(*) FILTER (NOT is_live) AS all_reference, count(*) FILTER (is_live) AS all_live
    FROM sides GROUP BY feature HAVING all_reference > 0 AND all_live > 0
)
SELECT * EXCLUDE (e, a), (a - e) * ln(a / e) AS psi_term
FROM (SELECT b.feature, bin_no, low + bin_no * width AS bin_start, count(*) FILTER (NOT is_live) AS n_reference,
             count(*) FILTER (is_live) AS n_live, n_reference / all_reference + 1e-8 AS e, n_live / all_live + 1e-8 AS a
      FROM bins b LEFT JOIN sides s
        ON s.feature = b.feature AND value >= low + bin_no * width
               AND (bin_no = 9 OR value < low + (bin_no + 1) * width)
      GROUP BY b.feature, bin_no, low, width, all_reference, all_live)
