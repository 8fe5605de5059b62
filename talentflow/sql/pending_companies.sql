WITH r AS (SELECT max(run_id) AS run_id FROM crawl_outcomes),
d AS (SELECT max(snapshot) AS snap FROM directory, r
      WHERE snapshot <= strptime(substring(r.run_id, 1, 8), '%Y%m%d')::DATE),
wl AS (SELECT slug, min(ordinal) AS min_ordinal FROM directory, d
       WHERE snapshot = d.snap AND slug IS NOT NULL GROUP BY slug),
o AS (SELECT slug, count(*)::BIGINT AS attempts, bool_or(outcome = 'success') AS ok
      FROM crawl_outcomes, r WHERE crawl_outcomes.run_id = r.run_id GROUP BY slug)
SELECT wl.slug, wl.min_ordinal, coalesce(o.attempts, 0)::BIGINT AS attempts
FROM wl LEFT JOIN o USING (slug)
WHERE NOT coalesce(o.ok, false)
