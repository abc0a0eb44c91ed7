-- Validation figures at every threshold.
SELECT * EXCLUDE (fold, best_pct), threshold_pct IS NOT DISTINCT FROM best_pct AS is_best
FROM sweep LEFT JOIN best_thresholds USING (model_name) WHERE fold = 'val'
