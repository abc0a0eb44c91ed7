-- Each retrain is the first check at least an interval after the one before.
WITH RECURSIVE fired AS (
    SELECT DISTINCT unnest([7, 14]) AS interval_days, NULL::BIGINT AS event_id, model_id, 0::DOUBLE AS days_elapsed,
           0::BIGINT AS days_since, 0::BIGINT AS retrain_no
    FROM checks
    UNION ALL
    SELECT interval_days, first(c.event_id ORDER BY c.days_elapsed, c.event_id), model_id, min(c.days_elapsed),
           floor(min(c.days_elapsed - f.days_elapsed)), retrain_no + 1
    FROM fired f JOIN checks c USING (model_id) WHERE floor(c.days_elapsed - f.days_elapsed) >= interval_days
    GROUP BY interval_days, model_id, retrain_no
)
SELECT * FROM fired WHERE retrain_no > 0
