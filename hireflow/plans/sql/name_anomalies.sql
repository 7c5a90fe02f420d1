-- Counts of missing, empty, padded, doubly spaced and long names.
-- DuckDB SQL over the tables registered as views under their names.
SELECT kind, rows FROM (
  SELECT count(*) FILTER (WHERE name IS NULL) AS "null", count(*) FILTER (WHERE name = '') AS "empty",
         count(*) FILTER (WHERE name <> '' AND regexp_matches(name, '^\s|\s$')) AS padded,
         count(*) FILTER (WHERE regexp_matches(name, '\s\s')) AS double_space,
         count(*) FILTER (WHERE length(name) > 100) AS long
  FROM hired_employees) t,
  LATERAL (VALUES ('null', "null"), ('empty', "empty"), ('padded', padded), ('double_space', double_space), ('long', long)) v(kind, rows)
