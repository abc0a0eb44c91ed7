-- Some filled columns of each transaction, and how many of its cells were filled.
WITH filled AS (
    SELECT transaction_id, column_name AS name, treatment, category IS NULL AS was_missing,
           coalesce(number, fill_number) AS x, coalesce(category, fill_text) AS text
    FROM cells JOIN fills USING (column_name) WHERE treatment <> 'drop'
)
SELECT transaction_id, max(x) FILTER (name = 'transaction_amt') AS transaction_amt,
       max(x) FILTER (name = 'addr1') AS addr1, max(x) FILTER (name = 'dist1') AS dist1,
       max(x) FILTER (name = 'd7') AS d7, max(x) FILTER (name = 'v15') AS v15, max(x) FILTER (name = 'id_02') AS id_02,
       max(text) FILTER (name = 'p_emaildomain') AS p_emaildomain, max(text) FILTER (name = 'm9') AS m9,
       max(text) FILTER (name = 'device_type') AS device_type, (count(*) FILTER (was_missing))::INT AS n_filled,
       (count(*) FILTER (was_missing AND treatment = 'flag'))::INT AS n_flags_set
FROM filled GROUP BY ALL
