SELECT page_key, min(kind) AS kind, count(*) AS fetches,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok_fetches,
       count(DISTINCT html) AS distinct_bodies,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM ({classified_pages}) c
WHERE allowed
GROUP BY page_key
