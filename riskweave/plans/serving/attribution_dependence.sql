-- The top feature's contribution at each of its test values.
SELECT feature_value, feature, contribution, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_fraud
FROM linear_contributions
WHERE feature = (
    SELECT feature FROM linear_contributions GROUP BY feature ORDER BY avg(abs(contribution)) DESC, feature LIMIT 1)
GROUP BY ALL
