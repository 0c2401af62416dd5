-- Every hour of every line is listed, marked as disrupted or clear, and compared with the clear hours at its time of day.
WITH episodes AS (
WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL),
pp AS (SELECT DISTINCT line_id, status, (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(start_time AS TIMESTAMPTZ) END) AS s, (CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(end_time AS TIMESTAMPTZ) END) AS e FROM periods),
v AS (SELECT * FROM pp WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
m AS (SELECT *, max(e) OVER (PARTITION BY line_id, status ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
n AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY line_id, status ORDER BY s, e
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM m)
SELECT line_id, status, min(s) AS episode_start, max(e) AS episode_end, count(*) AS periods FROM n GROUP BY line_id, status, ep
),
latest AS (
    SELECT id, naptanId AS naptan_id, vehicleId AS vehicle_id, lineId AS line_id, snapshot_ts, timeToStation AS time_to_station,
           (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected_arrival
    FROM arrivals_raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, landed_at DESC, expectedArrival ASC NULLS LAST, timeToStation ASC NULLS LAST,
        naptanId ASC NULLS LAST, vehicleId ASC NULLS LAST, lineId ASC NULLS LAST) = 1
),
hours AS (SELECT date_trunc('hour', snapshot_ts) AS h FROM arrivals_raw INTERSECT SELECT date_trunc('hour', snapshot_ts) FROM tubestatus_raw),
counts AS (SELECT line_id, h, count(*) AS n FROM latest JOIN hours ON date_trunc('hour', expected_arrival AT TIME ZONE 'UTC') = h WHERE line_id IS NOT NULL GROUP BY ALL),
grid AS (SELECT l.line_id, h, hour(h) AS hod, coalesce(n, 0) AS n FROM (SELECT DISTINCT line_id FROM counts) l CROSS JOIN hours LEFT JOIN counts USING (line_id, h)),
hit AS (SELECT DISTINCT g.line_id, g.h, g.hod, g.n, e.status FROM grid g JOIN episodes e ON e.line_id = g.line_id AND lower(trim(e.status)) <> 'good service'
        AND e.episode_start AT TIME ZONE 'UTC' < g.h + INTERVAL 1 HOUR AND e.episode_end AT TIME ZONE 'UTC' > g.h AND e.episode_start < e.episode_end),
usual AS (SELECT line_id, hod, avg(n) AS usual FROM grid ANTI JOIN hit USING (line_id, h) GROUP BY ALL)
SELECT line_id, status, count(*) AS disrupted_hours, count(usual) AS compared_hours, avg(n) FILTER (usual IS NOT NULL) AS mean_visits,
       avg(usual) AS usual_visits, avg(n) FILTER (usual IS NOT NULL) / nullif(avg(usual), 0) - 1 AS change
FROM hit LEFT JOIN usual USING (line_id, hod) GROUP BY line_id, status
