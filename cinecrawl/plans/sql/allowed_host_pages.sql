SELECT page_id, url, fetched_at, http_status, html FROM ({classified_pages}) c WHERE allowed
