WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot, slug ORDER BY ordinal) AS rn
    FROM directory WHERE slug IS NOT NULL) WHERE rn = 1),
snaps AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS idx FROM (SELECT DISTINCT snapshot FROM f)),
v AS (SELECT f.*, snaps.idx FROM f JOIN snaps USING (snapshot)),
m AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                   OR lag(name) OVER w IS DISTINCT FROM name OR lag(isHiring) OVER w IS DISTINCT FROM isHiring
                   OR lag(team_size) OVER w IS DISTINCT FROM team_size OR lag(one_liner) OVER w IS DISTINCT FROM one_liner
                   OR lag(latest_funding_stage) OVER w IS DISTINCT FROM latest_funding_stage THEN 1 ELSE 0 END AS st
  FROM v WINDOW w AS (PARTITION BY slug ORDER BY idx)),
r AS (SELECT *, sum(st) OVER (PARTITION BY slug ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m),
g AS (
  SELECT slug, run, min(idx) AS first_idx, max(idx) AS last_idx FROM r GROUP BY slug, run)
SELECT g.slug, r.snapshot AS valid_from, nx.snapshot AS valid_to, nx.snapshot IS NULL AS current,
       r.id, r.name, r.isHiring, r.team_size, r.one_liner, r.latest_funding_stage
FROM g JOIN r ON r.slug = g.slug AND r.idx = g.first_idx
LEFT JOIN snaps nx ON nx.idx = g.last_idx + 1
