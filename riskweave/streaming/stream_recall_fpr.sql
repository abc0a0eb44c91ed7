-- Recall and false positives per model and sliding hour.
SELECT *, tp / (tp + fn + 1e-8) AS recall, fp / (fp + tn + 1e-8) AS fpr
FROM (SELECT model_id, date_trunc('minute', predicted_at) - to_minutes(back) AS window_start, count(*) AS n_labelled,
             count(*) FILTER (is_fraud = 1 AND prob >= 0.5) AS tp, count(*) FILTER (is_fraud = 0 AND prob >= 0.5) AS fp,
             count(*) FILTER (is_fraud = 0 AND prob < 0.5) AS tn, count(*) FILTER (is_fraud = 1 AND prob < 0.5) AS fn
      FROM (SELECT *, unnest(range(60)) AS back FROM prompt_matches WHERE feedback_id IS NOT NULL)
      GROUP BY model_id, window_start)
WHERE n_labelled >= 50 AND tp + fn > 0
