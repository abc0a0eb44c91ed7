-- Each prediction's earliest verdict within the hour.
SELECT prediction_id, model_id, feedback_id IS NOT NULL AS matched, feedback_id, is_fraud,
       (epoch_us(labelled_at) - epoch_us(predicted_at)) / 1e6 AS delay_seconds
FROM prompt_matches
