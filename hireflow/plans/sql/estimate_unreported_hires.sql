-- Hires reported per quarter and the number expected once all late ones have arrived.
-- DuckDB SQL over the tables registered as views under their names.
WITH p AS (
    SELECT u.*, (position('.' IN file_name) > 0 AND lower(regexp_extract(file_name, '[^.]*$')) = 'csv') AS admitted,
           target_table IN ('hired_employees', 'departments', 'jobs') AS known,
           CASE WHEN regexp_full_match(regexp_replace(line, '\r$', ''), '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*))*')
         THEN list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,"]*)', 1),
              lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') WHEN x = '' THEN NULL ELSE x END)
    END AS fields
    FROM uploads u
),
v AS (
    SELECT p.*,
        CASE WHEN NOT known THEN 'unknown_target'
             WHEN fields IS NULL THEN 'malformed_quotes'
             WHEN len(fields) <> CASE WHEN target_table = 'hired_employees' THEN 5 ELSE 2 END THEN 'field_count'
             WHEN target_table = 'hired_employees' AND NOT ((fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL)) AND (fields[4] IS NULL OR (regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS BIGINT) IS NOT NULL)) AND (fields[5] IS NULL OR (regexp_full_match(fields[5], '[+-]?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL))) THEN 'bad_integer'
             WHEN target_table <> 'hired_employees' AND NOT (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL)) THEN 'bad_integer'
        END AS reason
    FROM p
),
st AS (
    SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS bad,
           bool_and(admitted) AS admitted, bool_and(known) AS known
    FROM v GROUP BY upload_id
),
ok AS (SELECT upload_id FROM st WHERE admitted AND known AND bad = 0),
lh AS (
    SELECT v.upload_id, v.line_no, v.received_at,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS id, fields[2] AS name, fields[3] AS datetime, CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS department_id, CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+') THEN try_cast(fields[5] AS BIGINT) END AS job_id
    FROM v JOIN ok USING (upload_id) WHERE v.target_table = 'hired_employees'
),
ld AS (
    SELECT v.upload_id, v.line_no, v.received_at, v.target_table, CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS id, fields[2] AS label
    FROM v JOIN ok USING (upload_id) WHERE v.target_table IN ('departments', 'jobs')
),
t AS (SELECT upload_id, received_at, CASE WHEN regexp_full_match(datetime,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
         THEN try_cast(substr(datetime, 1, 19) AS TIMESTAMP)
              - to_minutes(CASE WHEN substr(datetime, 20, 1) = 'Z' THEN 0
                                ELSE (CASE WHEN substr(datetime, 20, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(datetime, 21, 2) AS INT) * 60 + CAST(substr(datetime, 24, 2) AS INT))
                           END)
    END AS hire_ts FROM lh),
c AS (SELECT year(hire_ts) * 4 + quarter(hire_ts) - 1 AS h, year(received_at) * 4 + quarter(received_at) - 1 AS a FROM t WHERE hire_ts IS NOT NULL),
b AS (SELECT min(a) AS first, max(a) AS last FROM c),
d AS (SELECT unnest(range(0, last - first)) AS d, first, last FROM b),
f AS (
    SELECT d.d, coalesce(count(*) FILTER (WHERE a - h <= d.d + 1) / nullif(count(*) FILTER (WHERE a - h <= d.d), 0), 1) AS factor
    FROM d LEFT JOIN c ON h BETWEEN first AND last - d.d - 1 GROUP BY d.d
),
q AS (SELECT unnest(range(first, last + 1)) AS h, last FROM b),
r AS (SELECT q.h, q.last, count(c.h) AS reported FROM q LEFT JOIN c ON c.h = q.h GROUP BY ALL)
SELECT CAST(h // 4 AS INT) AS year, CAST(h % 4 + 1 AS INT) AS quarter, reported,
       list_reduce([CAST(reported AS DOUBLE)] || coalesce((SELECT list(factor ORDER BY d) FROM f WHERE d >= last - h), []), lambda x, y: x * y) AS expected
FROM r
