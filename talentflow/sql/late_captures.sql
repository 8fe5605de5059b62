WITH h AS (
  SELECT capture_id, run_id, url, fetched_at,
         max(fetched_at) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM captures)
SELECT capture_id, run_id, url, timezone('UTC', fetched_at) AS fetched_at,
       ((epoch_us(high) - epoch_us(fetched_at)) // 1000000)::BIGINT AS lateness_s
FROM h WHERE epoch_us(high) - epoch_us(fetched_at) > 3600000000::BIGINT
