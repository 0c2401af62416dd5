-- Outcome of every canned fetch response.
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
SELECT response_id, endpoint_id, feed, outcome,
       CAST(CASE WHEN outcome = 'saved' THEN CASE kind WHEN 'ARRAY' THEN json_array_length(body::JSON)
                                                    WHEN 'OBJECT' THEN len(json_keys(body::JSON)) ELSE 1 END
                 WHEN outcome = 'empty' THEN 0 END AS INTEGER) AS n_records,
       required AND outcome = 'failed' AS fatal,
       CASE WHEN outcome = 'saved' THEN
           'raw/' || feed || '/' || CASE WHEN feed = 'arrivals' THEN upper(trim(endpoint)) || '/' ELSE '' END
           || feed || '_' || strftime(requested_at, '%Y%m%d_%H%M%S') || '.json' END AS raw_path
FROM c
