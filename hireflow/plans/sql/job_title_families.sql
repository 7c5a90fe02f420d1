-- Each job title's role noun after dropping seniority words and level suffixes.
-- DuckDB SQL over the tables registered as views under their names.
WITH n AS (
    SELECT id, job, trim(split_part(CASE WHEN trim(regexp_replace(job, '\s+', ' ', 'g')) <> '' THEN lower(trim(regexp_replace(job, '\s+', ' ', 'g'))) END, '/', 1)) AS main FROM jobs
),
w AS (
    SELECT id, job,
           list_filter(string_split(regexp_replace(main, '\s+(i{1,3}|iv|v|vi{0,3}|ix|x|[0-9]+)$', ''), ' '),
                       lambda x: x <> '' AND x NOT IN ('junior', 'senior', 'lead', 'chief', 'principal', 'associate', 'head', 'staff', 'vp', 'sr', 'jr')) AS words
    FROM n
)
SELECT id, job, CASE WHEN len(words) > 0 THEN words[-1] END AS family FROM w
