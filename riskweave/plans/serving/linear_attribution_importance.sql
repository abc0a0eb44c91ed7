-- The twenty features with the greatest mean absolute contribution.
SELECT feature, (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature))::INT AS place, weight, train_mean,
       avg(abs(contribution)) AS mean_abs_contribution
FROM linear_contributions GROUP BY feature, weight, train_mean QUALIFY place <= 20
