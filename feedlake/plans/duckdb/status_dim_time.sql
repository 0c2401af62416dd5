-- Hours of period starts and ends.
WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
, ends AS (SELECT start_time AS t FROM periods WHERE start_time IS NOT NULL UNION ALL SELECT end_time FROM periods WHERE end_time IS NOT NULL)
, hours AS (SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(t AS TIMESTAMPTZ) END) AS h FROM ends)
SELECT TRY_CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_id, CAST(year(h) AS INTEGER) AS year,
       CAST(month(h) AS INTEGER) AS month, CAST(day(h) AS INTEGER) AS day, CAST(hour(h) AS INTEGER) AS hour,
       CAST(h AS DATE) AS date
FROM hours
