-- Drift of each model's latest inputs at every minute in which it logged any.
WITH ordered AS (
    SELECT prediction_id, model_id, date_trunc('minute', logged_at + INTERVAL '59.999999 seconds') AS as_of,
           row_number() OVER (PARTITION BY model_id ORDER BY logged_at, prediction_id) AS number
    FROM predictions
),
minutes AS (
    SELECT model_id, as_of, max(number) AS so_far FROM ordered GROUP BY ALL HAVING so_far >= 100
),
old AS (
    SELECT feature, value, count(*) AS n FROM baseline_values GROUP BY ALL
),
new AS (
    SELECT model_id, minutes.as_of, feature, value, count(*) AS n
    FROM minutes JOIN ordered USING (model_id) JOIN live_values USING (prediction_id)
    WHERE number BETWEEN so_far - 1999 AND so_far GROUP BY ALL
),
ranges AS (
    SELECT model_id, as_of, feature, sum(n) AS n_new, n_old, least(min(value), lowest) AS low,
           (greatest(max(value), highest) + 1e-8 - low) / 10 AS width
    FROM new JOIN (SELECT feature, min(value) AS lowest, max(value) AS highest, sum(n) AS n_old FROM old GROUP BY ALL)
         USING (feature)
    GROUP BY model_id, as_of, feature, lowest, highest, n_old HAVING n_new > 50
),
bins AS (
    SELECT DISTINCT feature, low, width, i, low + i * width AS start,
           if(i = 9, 'inf'::DOUBLE, low + (i + 1) * width) AS stop
    FROM ranges, range(10) steps(i)
),
expected AS (
    SELECT bins.*, sum(if(value >= start AND value < stop, n, 0)) AS in_old FROM bins JOIN old USING (feature)
    GROUP BY ALL
),
drift AS (
    SELECT model_id, as_of, feature, sum((a - e) * ln(a / e)) AS psi
    FROM (SELECT model_id, as_of, feature, i, in_old / n_old + 1e-8 AS e,
                 sum(if(value >= start AND value < stop, n, 0)) / max(n_new) + 1e-8 AS a
          FROM ranges JOIN expected USING (feature, low, width) JOIN new USING (model_id, as_of, feature) GROUP BY ALL)
    GROUP BY ALL
),
gauges AS (
    SELECT model_id, as_of, least(so_far, 2000) AS n_recent, max(psi) AS max_psi,
           (count(*) FILTER (psi > 0.2))::INT AS n_drifted, avg(psi) FILTER (feature LIKE 'card%') AS card_psi
    FROM minutes LEFT JOIN drift USING (model_id, as_of) GROUP BY ALL
)
SELECT * EXCLUDE (breach, run),
       breach AND as_of >= min(as_of) OVER (PARTITION BY model_id, run, breach) + INTERVAL 5 MINUTE AS drift_firing
FROM (SELECT *, coalesce(max_psi > 0.2, false) AS breach,
             count(*) FILTER (NOT breach) OVER (PARTITION BY model_id ORDER BY as_of) AS run
      FROM gauges)
