-- Test quality per class, and its means.
WITH classes AS (
    SELECT model_name, entry, coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision_score * recall / nullif(precision_score + recall, 0), 0) AS f1, support
    FROM (SELECT model_name, unnest(['fraud', 'non_fraud']) AS entry, unnest([tp, tn]) AS hits,
                 unnest([tp + fp, tn + fn]) AS predicted, unnest([tp + fn, tn + fp]) AS support
          FROM sweep WHERE fold = 'test' AND threshold_pct = 50)
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(precision_score), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted_avg', weighted_avg(precision_score, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
