-- Maximal merged intervals of each line and status.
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
