-- Clock hours covered by disruptions per line and day.
WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL),
v AS (SELECT DISTINCT line_id, status, (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(start_time AS TIMESTAMPTZ) END) AS s, (CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(end_time AS TIMESTAMPTZ) END) AS e FROM periods
      WHERE lower(trim(status)) <> 'good service'),
h AS (SELECT line_id, status, UNNEST(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hr
      FROM v WHERE s IS NOT NULL AND e IS NOT NULL AND s < e)
SELECT line_id, CAST(hr AS DATE) AS date, CAST(count(DISTINCT hr) AS INTEGER) AS hours, list_sort(list_distinct(list(status))) AS statuses
FROM h GROUP BY ALL
