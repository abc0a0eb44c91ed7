-- One engineered feature of each group, with 0 for whatever is undefined.
WITH placed AS (
    SELECT *, coalesce(card4, 'nan') || '_' || coalesce(card6, 'nan') AS kind,
           CASE WHEN isfinite(transaction_amt) AND card1 IS NOT NULL THEN transaction_amt END AS amount
    FROM card_transactions JOIN placement USING (transaction_id)
),
kinds AS (SELECT kind, row_number() OVER (ORDER BY kind) - 1 AS code FROM placed WHERE split = 'train' GROUP BY kind),
families AS (
    SELECT transaction_id, coalesce(avg(v), 0) AS v_mean, coalesce(stddev_samp(v), 0) AS v_std,
           coalesce(max(d) - min(d), 0) AS d_range
    FROM (SELECT transaction_id, if(regexp_full_match(column_name, 'v\d+'), number, NULL) AS v,
                 if(regexp_full_match(column_name, 'd\d+'), number, NULL) AS d FROM cells)
    GROUP BY ALL
)
SELECT transaction_id, split, v_mean, v_std, d_range, coalesce(code, -1) AS card_kind_code,
       if(lower(p_emaildomain) IN ('anon.example', 'veilmail.example', 'burnbox.test', 'nullpost.invalid'), 1, 0)
           AS p_is_risky,
       coalesce(avg(amount) OVER card, 0) AS card_amt_mean, count(amount) OVER card AS card_tx_count,
       coalesce(amount / nullif(avg(amount) OVER card + 1e-8, 0), 0) AS amt_vs_card_mean
FROM placed JOIN families USING (transaction_id) LEFT JOIN kinds USING (kind)
WINDOW card AS (PARTITION BY card1, split)
