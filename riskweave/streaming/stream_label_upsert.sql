-- The latest verdict on each prediction.
SELECT prediction_id, feedback_id, labelled_at, is_fraud, channel, min(labelled_at) OVER w AS first_labelled_at,
       count(DISTINCT is_fraud) OVER w = 2 AS disputed
FROM label_feedback WHERE is_fraud IN (0, 1) WINDOW w AS (PARTITION BY prediction_id)
QUALIFY row_number() OVER (w ORDER BY labelled_at DESC, feedback_id DESC) = 1
