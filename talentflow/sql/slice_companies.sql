SELECT (row_number() OVER (ORDER BY ordinal, id) - 1)::BIGINT AS position, slug, coalesce(name, slug) AS name,
       coalesce(description, '') AS description, ordinal
FROM directory
WHERE snapshot = (SELECT max(snapshot) FROM directory) AND slug IS NOT NULL
