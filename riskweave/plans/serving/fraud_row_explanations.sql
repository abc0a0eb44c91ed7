-- The ten strongest contributions of each test fraud.
SELECT transaction_id, (row_number() OVER strongest)::INT AS place, feature, feature_value, contribution
FROM linear_contributions WHERE label = 1
WINDOW strongest AS (PARTITION BY transaction_id ORDER BY abs(contribution) DESC, feature) QUALIFY place <= 10
