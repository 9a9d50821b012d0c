-- Uploaded files named *.csv (lower case), sorted by path.
SELECT path, string_split(path, '/')[-1] AS file_name, count(*) AS n_lines,
       row_number() OVER (ORDER BY path) AS position
FROM upload_lines
WHERE path LIKE '%.csv'
GROUP BY path
