-- Time and amount features of each transaction.
SELECT transaction_id, fmod(transaction_dt / 3600, 24) AS transaction_hour,
       fmod(transaction_dt / 86400, 7) AS transaction_day, trunc(transaction_dt / 604800)::BIGINT AS transaction_week,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amt_log, trunc(fmod(amount * 100, 100))::INT AS amt_cents
FROM (SELECT *, CASE WHEN isfinite(transaction_amt) THEN transaction_amt END AS amount FROM card_transactions)
