-- Quarter-over-quarter change in hires per department name.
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
c AS (SELECT department, CAST(year(hire_ts) AS INT) AS year, CAST(quarter(hire_ts) AS INT) AS quarter, count(*) AS hires
      FROM hd GROUP BY 1, 2, 3)
SELECT a.department, a.year, a.quarter, a.hires, coalesce(b.hires, 0) AS prev_hires, a.hires - coalesce(b.hires, 0) AS change
FROM c a LEFT JOIN c b
  ON a.department IS NOT DISTINCT FROM b.department
 AND b.year = CASE WHEN a.quarter = 1 THEN a.year - 1 ELSE a.year END
 AND b.quarter = CASE WHEN a.quarter = 1 THEN 4 ELSE a.quarter - 1 END
