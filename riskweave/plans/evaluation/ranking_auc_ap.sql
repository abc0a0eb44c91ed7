-- Average precision is the mean, over the frauds, of the precision at each one's own score.
SELECT model_name, fold, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud, auc_roc,
       avg(precision_here) FILTER (is_fraud = 1) AS average_precision
FROM (SELECT *, avg(is_fraud) OVER (PARTITION BY model_name, fold ORDER BY score DESC) AS precision_here FROM scores)
JOIN aucs USING (model_name, fold) GROUP BY ALL
