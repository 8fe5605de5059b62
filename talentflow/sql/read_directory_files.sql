WITH f AS (
  SELECT path, timezone('UTC', mtime) AS mtime, CAST(decode(content) AS JSON) AS j
  FROM landed_files WHERE dataset = 'directory_json'),
lists AS (
  SELECT path, mtime,
         CASE WHEN json_type(j) = 'ARRAY' THEN j
              ELSE json_extract(j, '$."' || list_filter(json_keys(j), lambda k: json_type(json_extract(j, '$."' || k || '"')) = 'ARRAY')[1] || '"')
         END AS arr
  FROM f),
elems AS (
  SELECT path, mtime, i AS ordinal, json_extract(arr, '$[' || i || ']') AS e
  FROM lists, range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT)) t(i)),
objs AS (SELECT path, mtime, ordinal, CAST(e AS MAP(VARCHAR, VARCHAR)) AS fields FROM elems WHERE json_type(e) = 'OBJECT')
SELECT path, mtime, ordinal::BIGINT AS ordinal, TRY_CAST(fields['id'] AS BIGINT) AS id, fields['slug'] AS slug,
       coalesce(fields['name'], fields['slug']) AS name, coalesce(fields['description'], '') AS description, fields
FROM objs
WHERE fields['slug'] IS NOT NULL
