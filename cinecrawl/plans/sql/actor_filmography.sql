WITH usable AS (
  SELECT * FROM ({classified_pages}) c WHERE http_status = 200 AND html IS NOT NULL AND allowed
), chosen AS (
  SELECT page_key AS person_id, html FROM (
    SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at, page_id) AS rn FROM usable
  ) ranked
  WHERE rn = 1 AND kind = 'person'
), matches AS (
  SELECT person_id, regexp_extract_all(html, 'id="actor-(tt[0-9]+)"', 1) AS ids FROM chosen
)
SELECT person_id, CAST(pos AS INTEGER) AS pos, ids[pos] AS movie_id
FROM (SELECT person_id, ids, unnest(generate_series(1, len(ids))) AS pos FROM matches WHERE len(ids) > 0) m
