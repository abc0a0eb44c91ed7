-- The Kolmogorov-Smirnov statistic of the first 30 numeric columns.
WITH watched AS (
    SELECT column_no FROM merged_columns WHERE is_numeric AND column_name <> 'is_fraud' ORDER BY column_no LIMIT 30
),
shares AS (
    SELECT column_name, column_no,
           count(number) FILTER (era = 'early') OVER whole AS n_early,
           count(number) FILTER (era = 'late') OVER whole AS n_late,
           count(number) FILTER (era = 'early') OVER below AS early,
           count(number) FILTER (era = 'late') OVER below AS late
    FROM cells JOIN watched USING (column_no)
    WINDOW whole AS (PARTITION BY column_no), below AS (PARTITION BY column_no ORDER BY number)
),
gaps AS (
    SELECT column_name, column_no, n_early, n_late,
           max(abs(early * n_late - late * n_early)) / nullif(n_early * n_late, 0) AS statistic,
           statistic * sqrt(n_early * n_late / nullif(n_early + n_late, 0)) AS x
    FROM shares GROUP BY column_name, column_no, n_early, n_late
)
SELECT column_name AS feature, n_early, n_late, statistic,
       if(x < 0.05, 1, list_sum(list_transform(range(1, 200), lambda k: 2 * pow(-1, k - 1) * exp(-2 * k * k * x * x))))
           AS p_value,
       coalesce(statistic > 0.1, false) AS drifted,
       (row_number() OVER (ORDER BY statistic DESC NULLS LAST, column_no))::INT AS place
FROM gaps
