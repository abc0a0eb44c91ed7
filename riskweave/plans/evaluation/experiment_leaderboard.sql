-- Validation figures at each model's tuned threshold.
SELECT model_name, threshold, tp, fp, tn, fn, precision_score, recall, f1, fp / (fp + tn + 1e-8) AS fpr, auc_roc,
       (500 * fn + 10 * fp)::DOUBLE AS business_cost,
       auc_roc IS NOT NULL AND row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, model_name) = 1 AS is_best
FROM tuned WHERE fold = 'val'
