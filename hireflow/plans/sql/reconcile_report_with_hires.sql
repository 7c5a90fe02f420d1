-- How the quarterly report of 2021 counts each hire row, or why it leaves it out.
-- DuckDB SQL over the tables registered as views under their names.
WITH h AS (
    SELECT department_id, job_id, year(CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
        THEN TRY_CAST(replace(substr(datetime, 1, 19), 'T', ' ') AS TIMESTAMP) - CASE WHEN datetime[20] = 'Z' THEN INTERVAL 0 MINUTE
             ELSE to_minutes(CAST((CASE WHEN datetime[20] = '-' THEN -1 ELSE 1 END) * (TRY_CAST(substr(datetime, 21, 2) AS INT) * 60 + TRY_CAST(substr(datetime, 24, 2) AS INT)) AS INT)) END END) AS y FROM hired_employees
),
m AS (
    SELECT y, (SELECT count(*) FROM departments d WHERE d.id = h.department_id) AS deps, (SELECT count(*) FROM jobs j WHERE j.id = h.job_id) AS jobs FROM h
),
o AS (
    SELECT CASE WHEN y IS NULL THEN 'no_time' WHEN y <> 2021 THEN 'other_year' WHEN deps = 0 THEN 'no_department'
                WHEN jobs = 0 THEN 'no_job' WHEN deps * jobs > 1 THEN 'repeated' ELSE 'counted' END AS outcome, deps * jobs AS pairs
    FROM m
)
SELECT n.outcome, count(o.outcome) AS hire_rows, coalesce(sum(CASE WHEN n.outcome IN ('counted', 'repeated') THEN pairs END), 0)::BIGINT AS report_hires
FROM (VALUES ('no_time'), ('other_year'), ('no_department'), ('no_job'), ('repeated'), ('counted')) n(outcome) LEFT JOIN o USING (outcome)
GROUP BY n.outcome
