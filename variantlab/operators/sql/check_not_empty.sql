-- Data rows per registered experiment: its CSV file's non-empty lines after
-- the header, or its feed rows when it has no file.
WITH files AS (
  SELECT path, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS n
  FROM upload_lines
  WHERE lower(regexp_extract(path, '\.([^.]*)$', 1)) = 'csv'
  GROUP BY path
), feed AS (
  SELECT experiment_id, count(*) AS n FROM variant_days GROUP BY experiment_id
)
SELECT e.experiment_id,
       CAST(CASE WHEN e.source_path IS NOT NULL THEN coalesce(f.n, 0) ELSE coalesce(d.n, 0) END AS BIGINT) AS n_rows,
       CASE WHEN e.source_path IS NOT NULL THEN coalesce(f.n, 0) ELSE coalesce(d.n, 0) END = 0 AS is_empty
FROM experiments e
LEFT JOIN files f ON f.path = e.source_path
LEFT JOIN feed d ON d.experiment_id = e.experiment_id
