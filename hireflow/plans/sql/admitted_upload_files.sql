-- Whether each upload's file name admits it.
-- DuckDB SQL over the tables registered as views under their names.
SELECT upload_id, any_value(file_name) AS file_name, bool_and((position('.' IN file_name) > 0 AND lower(regexp_extract(file_name, '[^.]*$')) = 'csv')) AS admitted
FROM uploads GROUP BY upload_id
