SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, kind,
       count(*) AS fetches,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok,
       count(*) FILTER (WHERE NOT (http_status = 200 AND html IS NOT NULL)) AS failed,
       CAST(coalesce(sum(length(html)), 0) AS BIGINT) AS bytes
FROM ({classified_pages}) c
GROUP BY 1, 2
