-- Views over the input tables that the SQL statements of several jobs build on.
WITH merged AS (
    SELECT * FROM card_transactions LEFT JOIN txn_identity USING (transaction_id)
),
placement AS (
    SELECT transaction_id,
           CASE WHEN place <= floor(n * 0.70::DOUBLE) THEN 'train'
                WHEN place <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split,
           CASE WHEN place <= floor(n * 0.60::DOUBLE) THEN 'early' ELSE 'late' END AS era,
           trunc(transaction_dt / 604800)::BIGINT AS week_no
    FROM (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) AS place, count(*) OVER () AS n
          FROM card_transactions)
),
merged_columns AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no, column_type <> 'VARCHAR' AS is_numeric
    FROM (DESCRIBE SELECT * FROM card_transactions LEFT JOIN txn_identity USING (transaction_id))
),
-- One row per cell of the merged table. number is a finite numeric value, and category that or a text value.
cells AS (
    SELECT placement.*, label, merged_columns.*, text, text IS NULL OR (is_numeric AND text LIKE '%nan') AS is_missing,
           CASE WHEN is_numeric AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
           CASE WHEN NOT is_numeric THEN text WHEN number = 0 THEN '0' ELSE number::VARCHAR END AS category
    FROM (SELECT transaction_id AS id, is_fraud AS label, COLUMNS(*)::VARCHAR FROM merged)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id, label))))
    JOIN merged_columns USING (column_name)
    JOIN placement ON transaction_id = id
),
fills AS (
    SELECT column_name, (count(*) - count(category)) / count(*) AS null_share,
           CASE WHEN null_share > 0.90 THEN 'drop' WHEN null_share > 0.05 THEN 'flag' ELSE 'keep' END AS treatment,
           CASE WHEN is_numeric AND treatment <> 'drop' THEN if(null_share = 0, 0, median(number)) END AS fill_number,
           CASE WHEN NOT is_numeric AND treatment <> 'drop'
                THEN if(null_share = 0, 'MISSING', first(category ORDER BY n DESC, category)) END AS fill_text
    FROM (SELECT *, count(category) OVER (PARTITION BY column_name, category) AS n
          FROM cells WHERE split = 'train' AND column_name NOT IN ('transaction_id', 'is_fraud'))
    GROUP BY column_name, is_numeric
),
linear_contributions AS (
    SELECT *, weight * (feature_value - train_mean) AS contribution
    FROM (SELECT transaction_id, label, split, feature, weight, coalesce(number, 0) AS feature_value,
                 avg(coalesce(number, 0)) FILTER (split = 'train') OVER (PARTITION BY feature) AS train_mean
          FROM cells JOIN serving_weights ON feature = column_name
          WHERE is_numeric AND column_name IN (SELECT column_name FROM (DESCRIBE card_transactions)))
    WHERE split = 'test'
),
delivery_headers AS (
    SELECT delivery_id, coalesce(string_split(max(line_text) FILTER (line_no = 0), ','), []) AS names
    FROM csv_lines GROUP BY delivery_id
),
delivery_fields AS (
    SELECT delivery_id, line_no, name, nullif(nullif(field, ''), 'NaN') AS text,
           CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(field AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN TRY_CAST(field AS BIGINT) END AS whole
    FROM (SELECT delivery_id, line_no, unnest(names) AS name, unnest(string_split(line_text, ',')) AS field
          FROM csv_lines JOIN delivery_headers USING (delivery_id)
          WHERE line_no <> 0 AND len(string_split(line_text, ',')) = len(names))
),
scores AS (
    SELECT * FROM holdout_scores WHERE is_fraud IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
-- The Mann-Whitney form of the area under the ROC curve, with mid-ranks for ties.
aucs AS (
    SELECT model_name, fold,
           (sum(mid_rank * is_fraud) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
               / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS auc_roc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
          FROM scores WINDOW w AS (PARTITION BY model_name, fold ORDER BY score))
    GROUP BY ALL
),
sweep AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT model_name, fold, threshold_pct,
                 count(*) FILTER (is_fraud = 1 AND score >= threshold_pct / 100) AS tp,
                 count(*) FILTER (is_fraud = 0 AND score >= threshold_pct / 100) AS fp,
                 count(*) FILTER (is_fraud = 0 AND score < threshold_pct / 100) AS tn,
                 count(*) FILTER (is_fraud = 1 AND score < threshold_pct / 100) AS fn
          FROM (SELECT *, unnest(range(10, 90))::INT AS threshold_pct FROM scores) GROUP BY ALL)
),
best_thresholds AS (
    SELECT model_name, first(threshold_pct ORDER BY f1 DESC, threshold_pct) AS best_pct
    FROM sweep WHERE fold = 'val' AND recall >= 0.80 GROUP BY ALL
),
tuned AS (
    SELECT *, threshold_pct / 100 AS threshold
    FROM sweep JOIN aucs USING (model_name, fold) LEFT JOIN best_thresholds USING (model_name)
    WHERE threshold_pct = coalesce(best_pct, 50)
),
request_items AS (
    SELECT request_id, received_at, endpoint,
           CASE WHEN json_type(document) <> 'OBJECT' OR document IS NULL THEN NULL
                WHEN endpoint <> '/predict/batch' THEN [document]
                WHEN json_type(document, '$.transactions') = 'ARRAY' THEN json_extract(document, '$.transactions[*]')
           END AS items
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS document FROM score_requests)
),
-- One row per item and field that validation or the served model looks at.
item_fields AS (
    SELECT *, json_extract_string(item, '$.' || name) AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM (SELECT request_id, generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS item FROM request_items),
         (SELECT name, bool_or(must_be_number) AS must_be_number
          FROM (SELECT unnest(['transaction_amt', 'card1', 'card2', 'card3', 'card5', 'addr1', 'addr2', 'dist1',
                               'transaction_dt']) AS name, true AS must_be_number
                UNION ALL SELECT feature, false FROM serving_weights)
          GROUP BY name)
),
request_verdicts AS (
    SELECT request_id, received_at, endpoint, len(items)::INT AS n_items,
           CASE WHEN items IS NULL OR bool_or(item_no >= 0 AND json_type(item) IS DISTINCT FROM 'OBJECT')
                  THEN 'bad_json'
                WHEN bool_or(name = 'transaction_amt' AND text IS NULL) THEN 'missing_amount'
                WHEN bool_or(must_be_number AND text IS NOT NULL AND number IS NULL) THEN 'bad_type'
                WHEN bool_or(name = 'transaction_amt' AND number <= 0) THEN 'amount_not_positive'
                WHEN bool_or(name = 'transaction_amt' AND number > 1000000) THEN 'amount_too_large'
           END AS reject_reason
    FROM request_items LEFT JOIN item_fields USING (request_id)
    GROUP BY request_id, received_at, endpoint, items
),
item_scores AS (
    SELECT request_id, received_at, endpoint, item_no::INT AS item_no, n_items AS batch_size,
           json_extract_string(item, '$.transaction_id') AS transaction_id, round(p, 6) AS fraud_probability,
           p, p >= 0.5 AS is_fraud,
           CASE WHEN abs(p - 0.5) > 0.3 THEN 'HIGH' WHEN abs(p - 0.5) > 0.1 THEN 'MEDIUM' ELSE 'LOW' END AS confidence
    FROM (SELECT request_id, item_no, item,
                 1 / (1 + exp(-sum(weight * coalesce(CASE name
                     WHEN 'intercept' THEN 1
                     WHEN 'amt_log' THEN ln(1 + greatest(amount, 0))
                     WHEN 'transaction_hour' THEN fmod(seconds / 3600, 24)
                     WHEN 'transaction_day' THEN fmod(seconds / 86400, 7)
                     ELSE number END, 0)))) AS p
          FROM (SELECT *, max(number) FILTER (name = 'transaction_amt') OVER w AS amount,
                       max(number) FILTER (name = 'transaction_dt') OVER w AS seconds
                FROM item_fields WINDOW w AS (PARTITION BY request_id, item_no))
          JOIN serving_weights ON feature = name GROUP BY ALL)
    JOIN request_verdicts USING (request_id) WHERE reject_reason IS NULL
),
predictions AS (
    SELECT DISTINCT *, CASE WHEN isfinite(transaction_amt) THEN transaction_amt END AS amount,
           13 - list_count([product_cd, card4, card6, p_emaildomain, r_emaildomain])
              - len(list_filter([transaction_amt, card1, card2, card3, card5, addr1, addr2, dist1],
                                lambda x: NOT isnan(x))) AS n_missing
    FROM prediction_log
),
timely AS (
    SELECT * FROM predictions WHERE logged_at <= predicted_at + INTERVAL 1 HOUR
),
live_values AS (
    SELECT prediction_id, feature, value
    FROM (UNPIVOT predictions ON transaction_amt, card1, card2, card3, card5, addr1, addr2, dist1
           INTO NAME feature VALUE value)
    WHERE isfinite(value)
),
baseline_values AS (
    SELECT feature, value
    FROM (UNPIVOT card_transactions ON transaction_amt, card1, card2, card3, card5, addr1, addr2, dist1
          INTO NAME feature VALUE value)
    WHERE isfinite(value)
),
prompt_matches AS (
    SELECT p.prediction_id, model_id, predicted_at, prob, feedback_id, is_fraud, labelled_at
    FROM timely p LEFT JOIN label_feedback f
      ON f.prediction_id = p.prediction_id AND is_fraud IN (0, 1)
     AND labelled_at BETWEEN predicted_at AND predicted_at + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY p.prediction_id ORDER BY labelled_at, feedback_id) = 1
),
checks AS (
    SELECT DISTINCT *, coalesce(recall < 0.75 OR auc < 0.82 OR (max_psi > 0.2 AND NOT isnan(max_psi)), false) AS breach
    FROM monitor_events
),
samples AS (
    SELECT *, coalesce(CASE WHEN reading < lag(reading) OVER w THEN reading ELSE reading - lag(reading) OVER w END, 0)
           AS step,
           coalesce(epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER w), 0) / 1e6 AS gap_seconds,
           epoch_us(sampled_at) AS t, ',' || label_set || ',' AS labels
    FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading))
    WINDOW w AS (PARTITION BY metric, instance, label_set ORDER BY sampled_at)
),
gauge_rules (alertname, metric, direction, threshold, hold, severity) AS (
    VALUES ('FraudRecallCritical', 'fraud_model_recall', -1, 0.70, 15, 'critical'),
           ('FraudRecallWarning', 'fraud_model_recall', -1, 0.80, 30, 'warning'),
           ('FraudFalsePositiveRateHigh', 'fraud_false_positive_rate', 1, 0.15, 900, 'warning'),
           ('DataDriftDetected', 'fraud_feature_psi_score', 1, 0.20, 300, 'warning'),
           ('DataDriftCritical', 'fraud_feature_psi_score', 1, 0.50, 120, 'critical'),
           ('MissingValueRateIncrease', 'fraud_input_missing_rate', 1, 0.15, 600, 'warning'),
           ('FraudAPIDown', 'up', 0, 0, 60, 'critical')
),
-- The samples of one run have the same number of failing samples before them.
gauge_states AS (
    SELECT *, min(sampled_at) OVER (PARTITION BY alertname, instance, label_set, run, met) AS active_at,
           met AND sampled_at >= active_at + to_seconds(hold) AS fires
    FROM (SELECT *, sign(reading - threshold) = direction AS met,
                 count(*) FILTER (NOT met) OVER (PARTITION BY alertname, instance, label_set ORDER BY t) AS run
          FROM samples JOIN gauge_rules USING (metric) WHERE metric <> 'up' OR job = 'fraud-api')
),
routed_events AS (
    SELECT DISTINCT *,
           CASE WHEN alertname IN ('FraudRecallCritical', 'DataDriftCritical', 'DataDriftDetected',
                                   'APILatencyCritical', 'FraudAPIDown') THEN 'named'
                WHEN severity IN ('critical', 'warning') THEN severity ELSE 'default' END AS route_name,
           CASE WHEN route_name IN ('named', 'critical') THEN 'retrain' ELSE 'log_only' END AS receiver,
           CASE route_name WHEN 'named' THEN 10 WHEN 'critical' THEN 15 ELSE 30 END AS wait_seconds,
           CASE route_name WHEN 'named' THEN 30 WHEN 'critical' THEN 60 WHEN 'warning' THEN 120 ELSE 240 END
               AS repeat_minutes
    FROM alert_events
),
webhook_calls AS (
    SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS document FROM alert_webhooks
),
firing_alerts AS (
    SELECT webhook_id, environment, received_at, place,
           coalesce(json_extract_string(alert, '$.labels.alertname'), '') AS alertname,
           trim(json_extract_string(alert, '$.annotations.value')) AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS value,
           CASE WHEN alertname IN ('FraudRecallCritical', 'FraudRecallWarning') THEN 'recall_drop'
                WHEN alertname IN ('DataDriftCritical', 'DataDriftDetected') THEN 'drift_alert'
                WHEN alertname IN ('LowConfidencePredictions', 'APILatencyCritical', 'APIHighErrorRate', 'FraudAPIDown')
                THEN 'performance_degradation' END AS meaning
    FROM (SELECT *, unnest(alerts) AS alert, generate_subscripts(alerts, 1) AS place
          FROM (SELECT *, json_extract(document, '$.alerts[*]') AS alerts FROM webhook_calls))
    WHERE json_extract_string(alert, '$.status') = 'firing'
)
