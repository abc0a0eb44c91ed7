-- Each file's columns with their counts and inferred types.
WITH named AS (
    SELECT delivery_id, column_name, min(place)::INT AS column_no
    FROM (SELECT delivery_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
          FROM delivery_headers)
    GROUP BY ALL
),
graded AS (
    SELECT delivery_id, column_no,
           CASE WHEN field IN ('', 'NaN') THEN 0
                WHEN regexp_full_match(field, '\s*[+-]?\d+\s*') AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 1
                WHEN regexp_full_match(field, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN 2 ELSE 3 END AS grade
    FROM (SELECT delivery_id, unnest(string_split(line_text, ',')) AS field, generate_subscripts(names, 1) AS column_no
          FROM csv_lines JOIN delivery_headers USING (delivery_id)
          WHERE line_no <> 0 AND len(string_split(line_text, ',')) = len(names))
)
SELECT delivery_id, column_name, named.column_no, count(*) FILTER (grade > 0) AS n_values,
       count(*) FILTER (grade = 0) AS n_missing, count(*) FILTER (grade = 3) AS n_text,
       ['bigint', 'double', 'string'][max(grade)] AS file_type,
       coalesce(['bigint', 'double', 'string'][max(max(grade)) OVER (PARTITION BY column_name)], 'double') AS feed_type
FROM named LEFT JOIN graded USING (delivery_id, column_no) GROUP BY delivery_id, column_name, named.column_no
