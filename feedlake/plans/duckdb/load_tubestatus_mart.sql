-- Load counts of the tubestatus mart into an empty lake: every distinct row id is new.
SELECT feed, table_name, batch_rows, batch_rows AS new_rows FROM (
SELECT 'tubestatus' AS feed, 'dim_line' AS table_name, count(DISTINCT sha256(concat_ws('||', line_id, line_name, mode))) AS batch_rows
FROM (
WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
SELECT line_id, line_name, mode FROM periods
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY snapshot_ts, start_time NULLS FIRST, line_name NULLS FIRST, mode NULLS FIRST) = 1
) AS t
UNION ALL
SELECT 'tubestatus' AS feed, 'dim_time' AS table_name, count(DISTINCT sha256(concat_ws('||', time_id, year, month, day, hour, date))) AS batch_rows
FROM (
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
) AS t
UNION ALL
SELECT 'tubestatus' AS feed, 'fact_status' AS table_name, count(DISTINCT sha256(concat_ws('||', line_id, status, reason, start_time_id, end_time_id, fact_tube_status_id))) AS batch_rows
FROM (
WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
, keyed AS (SELECT *, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(start_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS start_time_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(end_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS end_time_id FROM periods),
fact AS (SELECT line_id, status, reason, start_time_id, end_time_id,
                sha256(concat_ws('||', line_id, start_time_id, end_time_id, status)) AS fact_tube_status_id FROM keyed
         QUALIFY row_number() OVER (PARTITION BY line_id, start_time_id, end_time_id, status
             ORDER BY snapshot_ts, start_time NULLS FIRST, end_time NULLS FIRST, reason NULLS FIRST) = 1)
SELECT * FROM fact
) AS t
) AS a
