SELECT page_id, kind, page_key, host, allowed FROM ({classified_pages}) c
