-- Each health check against the limits.
SELECT event_id, model_id, breach AS should_retrain,
       CASE WHEN NOT breach THEN 'no trigger' ELSE concat_ws('; ',
           if(recall < 0.75, printf('recall=%.4f < 0.75', recall), NULL),
           if(auc < 0.82, printf('auc=%.4f < 0.82', auc), NULL),
           if(max_psi > 0.2 AND NOT isnan(max_psi), printf('PSI=%.4f > 0.2', max_psi), NULL)) END AS reason
FROM checks
