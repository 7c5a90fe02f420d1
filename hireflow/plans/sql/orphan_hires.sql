-- Fact rows whose department or job is NULL or unknown.
-- DuckDB SQL over the tables registered as views under their names.
SELECT id, name, datetime, department_id, job_id, missing_department, missing_job FROM (
    SELECT h.*,
           NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = h.department_id) AS missing_department,
           NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = h.job_id) AS missing_job
    FROM hired_employees h
) h WHERE missing_department OR missing_job
