-- Quality of each trailing hour under the labels known at its end.
WITH labelled AS (
    SELECT model_id, as_of, prediction_id, prob, last(is_fraud ORDER BY labelled_at, feedback_id) AS label
    FROM (SELECT prediction_id, model_id, prob,
                 date_trunc('minute', predicted_at + INTERVAL '59.999999 seconds') + to_minutes(i) AS as_of
          FROM predictions, range(60) steps(i) WHERE prob BETWEEN 0 AND 1)
    JOIN label_feedback USING (prediction_id)
    WHERE is_fraud IN (0, 1) AND labelled_at <= as_of GROUP BY ALL
),
figures AS (
    SELECT model_id, as_of, count(*) AS n_labelled, count(*) FILTER (label = 1) AS n_fraud,
           coalesce(avg(label) FILTER (prob >= 0.5), 0) AS precision_score,
           2 * count(*) FILTER (label = 1 AND prob >= 0.5) / (n_fraud + count(*) FILTER (prob >= 0.5)) AS f1,
           (sum(mid_rank * label) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * (n_labelled - n_fraud), 0)
               AS auc_roc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
          FROM labelled WINDOW w AS (PARTITION BY model_id, as_of ORDER BY prob))
    GROUP BY model_id, as_of HAVING n_labelled >= 50 AND n_fraud > 0
)
SELECT *, CASE WHEN round(precision_score, 6) >= 0.85 THEN 'green'
               WHEN round(precision_score, 6) >= 0.70 THEN 'yellow' ELSE 'red' END AS precision_band,
       CASE WHEN round(auc_roc, 6) >= 0.90 THEN 'green' WHEN round(auc_roc, 6) >= 0.85 THEN 'yellow'
            WHEN auc_roc IS NOT NULL THEN 'red' END AS auc_band
FROM figures
