-- The quarterly report of 2021 over all distinct hires and the latest department and job names.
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
departments_clean AS (
    SELECT i.id, CASE WHEN u.id IS NOT NULL THEN u.l.v ELSE (SELECT min(department) FROM departments g WHERE g.id = i.id) END AS department
    FROM (SELECT id FROM departments WHERE id IS NOT NULL UNION SELECT id FROM ld WHERE target_table = 'departments' AND id IS NOT NULL) i
    LEFT JOIN (SELECT id, arg_max(struct_pack(v := label), (received_at, upload_id, line_no)) AS l FROM ld WHERE target_table = 'departments' GROUP BY id) u ON u.id = i.id
),
jobs_clean AS (
    SELECT i.id, CASE WHEN u.id IS NOT NULL THEN u.l.v ELSE (SELECT min(job) FROM jobs g WHERE g.id = i.id) END AS job
    FROM (SELECT id FROM jobs WHERE id IS NOT NULL UNION SELECT id FROM ld WHERE target_table = 'jobs' AND id IS NOT NULL) i
    LEFT JOIN (SELECT id, arg_max(struct_pack(v := label), (received_at, upload_id, line_no)) AS l FROM ld WHERE target_table = 'jobs' GROUP BY id) u ON u.id = i.id
),
hires AS (SELECT id, name, datetime, department_id, job_id FROM hired_employees UNION SELECT id, name, datetime, department_id, job_id FROM lh),
t AS (SELECT *, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
        THEN TRY_CAST(replace(substr(datetime, 1, 19), 'T', ' ') AS TIMESTAMP) - CASE WHEN datetime[20] = 'Z' THEN INTERVAL 0 MINUTE
             ELSE to_minutes(CAST((CASE WHEN datetime[20] = '-' THEN -1 ELSE 1 END) * (TRY_CAST(substr(datetime, 21, 2) AS INT) * 60 + TRY_CAST(substr(datetime, 24, 2) AS INT)) AS INT)) END END AS ts FROM hires)
SELECT department, job, count(*) FILTER (WHERE quarter(ts) = 1) AS Q1, count(*) FILTER (WHERE quarter(ts) = 2) AS Q2,
       count(*) FILTER (WHERE quarter(ts) = 3) AS Q3, count(*) FILTER (WHERE quarter(ts) = 4) AS Q4
FROM t JOIN departments_clean d ON d.id = t.department_id JOIN jobs_clean j ON j.id = t.job_id
WHERE year(ts) = 2021 GROUP BY department, job ORDER BY department NULLS FIRST, job NULLS FIRST
