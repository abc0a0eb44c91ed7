-- Test figures at each model's tuned threshold, and the decision.
SELECT model_name, threshold, tp, fp, tn, fn, precision_score, recall, f1, auc_roc,
       (500 * fn + 10 * fp)::DOUBLE AS total_cost, (500 * tp - 10 * fp)::DOUBLE AS net_value,
       CASE WHEN auc_roc >= 0.85 AND recall >= 0.75 THEN 'DEPLOY' ELSE 'NO_DEPLOY' END AS decision,
       concat_ws(',', if(auc_roc >= 0.85, NULL, 'low_auc'), if(recall >= 0.75, NULL, 'low_recall')) AS reasons
FROM tuned WHERE fold = 'test'
