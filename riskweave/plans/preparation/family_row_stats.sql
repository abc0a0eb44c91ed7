-- Statistics across each transaction's v and d columns.
SELECT * FROM (
    SELECT transaction_id, avg(number) AS v_mean, stddev_samp(number) AS v_std, max(number) AS v_max,
           min(number) AS v_min, (count(*) - count(number))::INT AS v_missing,
           (count(*) FILTER (number IS DISTINCT FROM 0))::INT AS v_nonzero
    FROM cells WHERE regexp_full_match(column_name, 'v\d+') GROUP BY ALL)
JOIN (
    SELECT transaction_id, max(number) - min(number) AS d_range, avg(number) AS d_mean
    FROM cells WHERE regexp_full_match(column_name, 'd\d+') GROUP BY ALL) USING (transaction_id)
