-- Each amount beside all amounts of its card.
SELECT transaction_id, card1, avg(amount) OVER card AS card_amt_mean, stddev_samp(amount) OVER card AS card_amt_std,
       CASE WHEN card1 IS NOT NULL THEN count(amount) OVER card END AS card_tx_count,
       amount / nullif(avg(amount) OVER card + 1e-8, 0) AS amt_vs_card_mean
FROM (SELECT *, CASE WHEN isfinite(transaction_amt) AND card1 IS NOT NULL THEN transaction_amt END AS amount
      FROM card_transactions)
WINDOW card AS (PARTITION BY card1)
