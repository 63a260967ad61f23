SELECT page_key, min(kind) AS kind, count(DISTINCT url) AS variants, list_sort(list(DISTINCT url)) AS urls
FROM ({classified_pages}) c
WHERE allowed AND kind IN ('title', 'person')
GROUP BY page_key
HAVING count(DISTINCT url) >= 2
