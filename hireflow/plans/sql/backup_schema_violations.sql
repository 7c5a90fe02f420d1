-- Fact rows a strict backup would refuse.
-- DuckDB SQL over the tables registered as views under their names.
SELECT id, name, datetime, department_id, job_id FROM hired_employees
WHERE id IS NULL OR name IS NULL OR datetime IS NULL OR department_id IS NULL OR job_id IS NULL
   OR id NOT BETWEEN -2147483648 AND 2147483647
   OR department_id NOT BETWEEN -2147483648 AND 2147483647
   OR job_id NOT BETWEEN -2147483648 AND 2147483647
