-- The best validated model and the outcome of promoting it.
SELECT v.model_name, v.auc_roc AS val_auc, v.threshold, t.auc_roc AS test_auc, coalesce(t.recall, 0) AS test_recall,
       CASE WHEN test_auc >= 0.85 AND test_recall >= 0.75 THEN 'SUCCESS' ELSE 'SKIPPED' END AS status,
       CASE WHEN status = 'SUCCESS' THEN replace(printf('auc%.4f', test_auc), '.', '') END AS model_version,
       CASE WHEN status = 'SKIPPED' THEN 'metrics_below_threshold' END AS reason
FROM tuned v LEFT JOIN tuned t ON t.model_name = v.model_name AND t.fold = 'test'
WHERE v.fold = 'val' AND v.auc_roc IS NOT NULL ORDER BY v.auc_roc DESC, v.model_name LIMIT 1
