-- Errors and their price at the default threshold.
SELECT * EXCLUDE (threshold_pct), fp / (fp + tn + 1e-8) AS fpr, 5e2 * fn AS missed_loss, 1e1 * fp AS review_cost,
       missed_loss + review_cost AS total_cost, 5e2 * (tp + fn) AS at_risk, 5e2 * tp AS savings,
       savings - review_cost AS net_value
FROM sweep WHERE threshold_pct = 50
