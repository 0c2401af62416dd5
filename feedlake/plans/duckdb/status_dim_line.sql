-- Lines with at least one status period.
WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
SELECT line_id, line_name, mode FROM periods
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY snapshot_ts, start_time NULLS FIRST, line_name NULLS FIRST, mode NULLS FIRST) = 1
