WITH usable AS (
  SELECT * FROM ({classified_pages}) c WHERE http_status = 200 AND html IS NOT NULL AND allowed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at, page_id) AS rn,
         count(*) OVER (PARTITION BY page_key) AS fetches
  FROM usable
), urls AS (
  SELECT page_key, count(DISTINCT url) AS distinct_urls FROM usable GROUP BY page_key
)
SELECT r.page_key, r.kind, r.page_id, r.url, r.fetched_at, r.fetches, u.distinct_urls
FROM ranked r JOIN urls u USING (page_key)
WHERE r.rn = 1
