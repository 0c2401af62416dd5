-- URLs requested by two or more endpoints.
SELECT lower(trim(url)) AS url, list_sort(list(endpoint_id)) AS endpoint_ids, list_sort(list_distinct(list(feed))) AS feeds
FROM feed_endpoints GROUP BY 1 HAVING count(*) >= 2
