-- Next quarter's hires per department id from a least-squares trend over its whole history.
-- DuckDB SQL over the tables registered as views under their names.
WITH h AS (
    SELECT *, CASE WHEN regexp_full_match(datetime,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
         THEN try_cast(substr(datetime, 1, 19) AS TIMESTAMP)
              - to_minutes(CASE WHEN substr(datetime, 20, 1) = 'Z' THEN 0
                                ELSE (CASE WHEN substr(datetime, 20, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(datetime, 21, 2) AS INT) * 60 + CAST(substr(datetime, 24, 2) AS INT))
                           END)
    END AS hire_ts
    FROM hired_employees
),
hd AS (
    SELECT h.*, d.department FROM h JOIN departments d ON h.department_id = d.id WHERE h.hire_ts IS NOT NULL
),
per AS (SELECT department_id, CAST(year(hire_ts) * 4 + quarter(hire_ts) - 1 AS BIGINT) AS t, count(*) AS hires FROM hd GROUP BY 1, 2),
span AS (SELECT department_id, min(t) AS lo, (SELECT max(t) FROM per) AS hi FROM per GROUP BY 1),
grid AS (SELECT department_id, unnest(generate_series(lo, hi)) AS t FROM span),
s AS (SELECT g.department_id, g.t, coalesce(p.hires, 0) AS hires FROM grid g LEFT JOIN per p USING (department_id, t)),
last AS (SELECT max(t) AS last FROM s),
fit0 AS (
    SELECT department_id, count(*) AS n, arg_max(hires, t) AS last_hires,
           CAST(sum(t) AS DOUBLE) AS st, CAST(sum(hires) AS DOUBLE) AS sy,
           sum(CAST(t AS DOUBLE) * t) AS stt, sum(CAST(t AS DOUBLE) * hires) AS sty
    FROM s GROUP BY 1
),
fit1 AS (
    SELECT *, CASE WHEN n * stt - st * st <> 0 THEN (n * sty - st * sy) / (n * stt - st * st) ELSE 0.0 END AS slope
    FROM fit0
),
fit AS (SELECT *, (sy - slope * st) / n AS intercept FROM fit1)
SELECT department_id, CAST(floor((last.last + 1) / 4) AS INT) AS year, CAST((last.last + 1) % 4 + 1 AS INT) AS quarter,
       n AS history_quarters, CAST(last_hires AS BIGINT) AS last_hires, round(slope, 6) AS trend_per_quarter,
       greatest(0.0, intercept + slope * (last.last + 1)) AS forecast_hires
FROM fit, last
