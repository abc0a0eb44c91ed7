-- The card's activity over the hour and the day up to each transaction.
SELECT transaction_id, card1, count(*) OVER last_hour AS count_1h, sum(amount) OVER last_hour AS amount_1h,
       count(*) OVER last_day AS count_24h, sum(amount) OVER last_day AS amount_24h
FROM (SELECT *, if(isfinite(transaction_amt), transaction_amt, 0) AS amount FROM card_transactions)
WHERE card1 IS NOT NULL
WINDOW last_hour AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 3600 PRECEDING),
       last_day AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 86400 PRECEDING)
UNION ALL SELECT transaction_id, card1, NULL, NULL, NULL, NULL FROM card_transactions WHERE card1 IS NULL
