SELECT page_id, url, http_status, reason FROM (
  SELECT *,
         CASE WHEN host IS NULL THEN 'bad_url'
              WHEN NOT allowed THEN 'foreign_host'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN html IS NULL OR html = '' THEN 'no_body'
              WHEN regexp_matches(path, '^/(title|name)/') AND kind = 'other' THEN 'bad_id'
         END AS reason
  FROM ({classified_pages}) c
) checked
WHERE reason IS NOT NULL
