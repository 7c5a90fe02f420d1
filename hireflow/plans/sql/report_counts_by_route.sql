-- Service calls per route, year and month.
-- DuckDB SQL over the tables registered as views under their names.
SELECT route, CAST(year(requested_at) AS INT) AS year, CAST(month(requested_at) AS INT) AS month, count(*) AS calls
FROM requests GROUP BY 1, 2, 3
