WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot, slug ORDER BY ordinal) AS rn
    FROM directory WHERE slug IS NOT NULL) WHERE rn = 1),
days AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM (SELECT DISTINCT snapshot FROM f)),
now AS (SELECT f.*, days.prev FROM f JOIN days USING (snapshot) WHERE days.prev IS NOT NULL),
was AS (SELECT days.snapshot AS next_snap, f.* FROM f JOIN days ON f.snapshot = days.prev),
j AS (
  SELECT coalesce(n.snapshot, w.next_snap) AS snapshot, coalesce(n.slug, w.slug) AS slug,
         n.slug IS NOT NULL AS in_now, w.slug IS NOT NULL AS in_was,
         list_filter([
           CASE WHEN n.name IS DISTINCT FROM w.name THEN 'name' END,
           CASE WHEN n.isHiring IS DISTINCT FROM w.isHiring THEN 'isHiring' END,
           CASE WHEN n.team_size IS DISTINCT FROM w.team_size THEN 'team_size' END,
           CASE WHEN n.one_liner IS DISTINCT FROM w.one_liner THEN 'one_liner' END,
           CASE WHEN n.latest_funding_stage IS DISTINCT FROM w.latest_funding_stage THEN 'latest_funding_stage' END], lambda x: x IS NOT NULL) AS cols
  FROM now n FULL OUTER JOIN was w ON n.snapshot = w.next_snap AND n.slug = w.slug)
SELECT snapshot, slug,
       CASE WHEN NOT in_was THEN 'added' WHEN NOT in_now THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_now AND in_was THEN cols ELSE []::VARCHAR[] END AS columns_changed
FROM j
WHERE NOT in_was OR NOT in_now OR len(cols) > 0
