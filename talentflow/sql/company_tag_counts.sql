WITH cur AS (
  SELECT slug, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY snapshot DESC, ordinal) AS rn
    FROM directory WHERE slug IS NOT NULL) WHERE rn = 1 AND snapshot = (SELECT max(snapshot) FROM directory)),
t AS (SELECT slug, lower(regexp_replace(unnest(tags), '^' || '[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]' || '+|' || '[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]' || '+$', '', 'g')) AS tag FROM cur)
SELECT tag, count(DISTINCT slug)::BIGINT AS companies FROM t WHERE tag <> '' GROUP BY tag
