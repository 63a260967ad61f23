WITH total AS (
  SELECT count(*) AS total_rows FROM crawl_pages
), counts AS (
  SELECT page_key, min(kind) AS kind, count(*) AS fetches
  FROM ({classified_pages}) c WHERE allowed GROUP BY page_key
), ranked AS (
  SELECT row_number() OVER (ORDER BY fetches DESC, page_key) AS rank, page_key, kind, fetches FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, page_key, kind, fetches, CAST(fetches AS DOUBLE) / total_rows AS share
FROM ranked, total
WHERE rank <= 20
