WITH usable AS (
  SELECT * FROM ({classified_pages}) c WHERE http_status = 200 AND html IS NOT NULL AND allowed
), firsts AS (
  SELECT page_id, page_key,
         first_value(page_id) OVER (PARTITION BY page_key, html ORDER BY fetched_at, page_id) AS original_id
  FROM usable
)
SELECT page_id, page_key, original_id FROM firsts WHERE page_id <> original_id
