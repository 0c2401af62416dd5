-- Fetch outcomes per endpoint.
WITH j AS (
    SELECT r.response_id, r.endpoint_id, e.feed, e.endpoint, e.required, r.requested_at, r.http_status, r.body,
           r.body IS NOT NULL AND json_valid(r.body) AS ok_json
    FROM fetch_responses r JOIN feed_endpoints e USING (endpoint_id)
), k AS (
    SELECT *, CASE WHEN ok_json THEN json_type(body::JSON) END AS kind FROM j
), c AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 OR NOT ok_json THEN 'failed'
        WHEN kind = 'NULL' OR (kind = 'ARRAY' AND json_array_length(body::JSON) = 0)
             OR (kind = 'OBJECT' AND len(json_keys(body::JSON)) = 0) THEN 'empty'
        ELSE 'saved' END AS outcome
    FROM k
)
SELECT c.endpoint_id, e.feed, e.required, count(*) AS requests, count(*) FILTER (outcome = 'saved') AS saved,
       count(*) FILTER (outcome = 'empty') AS empty, count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (c.http_status IS NULL) AS timeouts, avg(length(c.body)) FILTER (outcome = 'saved') AS mean_body_chars
FROM c JOIN feed_endpoints e USING (endpoint_id) GROUP BY c.endpoint_id, e.feed, e.required
