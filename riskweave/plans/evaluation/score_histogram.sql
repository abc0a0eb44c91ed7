-- Fifty-bin densities of the test scores.
WITH bins AS (
    SELECT model_name, is_fraud, unnest(range(50))::INT AS bin_no, lo - pad AS low,
           (hi + pad - (lo - pad)) / 50 AS width, n
    FROM (SELECT model_name, is_fraud, min(score) AS lo, max(score) AS hi, if(lo = hi, 0.5, 0) AS pad, count(*) AS n
          FROM scores WHERE fold = 'test' GROUP BY model_name, is_fraud)
)
SELECT b.model_name, b.is_fraud, bin_no, low + bin_no * width AS bin_start, count(score) AS n_rows,
       n_rows / (n * width) AS density
FROM bins b LEFT JOIN scores s
  ON s.model_name = b.model_name AND s.is_fraud = b.is_fraud AND fold = 'test'
 AND score >= low + bin_no * width AND (bin_no = 49 OR score < low + (bin_no + 1) * width)
GROUP BY b.model_name, b.is_fraud, bin_no, low, width, n
