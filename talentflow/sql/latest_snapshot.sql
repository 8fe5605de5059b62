SELECT dataset, path, timezone('UTC', mtime) AS mtime, size FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY mtime DESC, path DESC) AS rn FROM landed_files)
WHERE rn = 1
