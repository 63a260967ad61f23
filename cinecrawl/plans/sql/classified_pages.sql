SELECT *,
       CASE kind WHEN 'title' THEN regexp_extract(path, '/title/(tt[0-9]+)(/|$)', 1)
                 WHEN 'person' THEN regexp_extract(path, '/name/(nm[0-9]{7,})(/|$)', 1)
                 ELSE split_part(url, '#', 1) END AS page_key,
       coalesce(host = 'films.example.com' OR ends_with(host, '.films.example.com'), false) AS allowed
FROM (
  SELECT *,
         CASE WHEN starts_with(path, '/search/title/') THEN 'listing'
              WHEN regexp_matches(path, '/title/tt[0-9]+(/|$)') THEN 'title'
              WHEN regexp_matches(path, '/name/nm[0-9]{7,}(/|$)') THEN 'person'
              ELSE 'other' END AS kind
  FROM (
    SELECT *,
           nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS host,
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
    FROM crawl_pages
  ) parsed
) kinded
