-- Each delivered file's violations of the packaged schema.
WITH rules (name, required, low, high, null_limit) AS (
    VALUES ('transaction_id', true, NULL, NULL, 0), ('is_fraud', true, 0, 1, 0),
           ('transaction_dt', true, NULL, NULL, 0),
           ('transaction_amt', true, 0.01::DOUBLE, 50000::DOUBLE, 0.01::DOUBLE), ('card1', false, NULL, NULL, NULL)
),
seen AS (
    SELECT * FROM rules JOIN (
        SELECT delivery_id, name, count(text) - count(number) AS n_text, min(number) AS least_value,
               max(number) AS greatest_value, count(*) FILTER (text IS NULL) / count(*) AS null_share
        FROM delivery_fields GROUP BY ALL) USING (name)
)
SELECT delivery_id, 'required' AS rule, name AS column_name, NULL::DOUBLE AS observed, NULL::DOUBLE AS allowed
FROM delivery_headers JOIN rules ON required AND NOT list_contains(names, name)
UNION ALL SELECT delivery_id, 'not_numeric', name, n_text, 0 FROM seen WHERE n_text > 0
UNION ALL SELECT delivery_id, 'below_min', name, least_value, low FROM seen WHERE least_value < low
UNION ALL SELECT delivery_id, 'above_max', name, greatest_value, high FROM seen WHERE greatest_value > high
UNION ALL SELECT delivery_id, 'null_fraction', name, null_share, null_limit FROM seen WHERE null_share > null_limit
