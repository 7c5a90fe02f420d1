-- NULL and empty counts for every column of the three tables.
-- DuckDB SQL over the tables registered as views under their names.
SELECT 'hired_employees' AS table_name, c AS column_name, rows, nulls, empties FROM (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE id IS NULL) AS n1, count(*) FILTER (WHERE name IS NULL) AS n2, count(*) FILTER (WHERE datetime IS NULL) AS n3,
    count(*) FILTER (WHERE department_id IS NULL) AS n4, count(*) FILTER (WHERE job_id IS NULL) AS n5,
    count(*) FILTER (WHERE name = '') AS e2, count(*) FILTER (WHERE datetime = '') AS e3
  FROM hired_employees) t,
  LATERAL (VALUES ('id', n1, 0), ('name', n2, e2), ('datetime', n3, e3), ('department_id', n4, 0), ('job_id', n5, 0)) v(c, nulls, empties)
UNION ALL
SELECT 'departments', c, rows, nulls, empties FROM (
  SELECT count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS n1, count(*) FILTER (WHERE department IS NULL) AS n2,
         count(*) FILTER (WHERE department = '') AS e2 FROM departments) t,
  LATERAL (VALUES ('id', n1, 0), ('department', n2, e2)) v(c, nulls, empties)
UNION ALL
SELECT 'jobs', c, rows, nulls, empties FROM (
  SELECT count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS n1, count(*) FILTER (WHERE job IS NULL) AS n2,
         count(*) FILTER (WHERE job = '') AS e2 FROM jobs) t,
  LATERAL (VALUES ('id', n1, 0), ('job', n2, e2)) v(c, nulls, empties)
