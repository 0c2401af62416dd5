-- Files and records per feed and UTC capture date, as archived.
SELECT 'bikepoint' AS feed, CAST(snapshot_ts AS DATE) AS capture_date, count(DISTINCT snapshot_file) AS files, count(*) AS records
FROM bikepoint_raw GROUP BY 1, 2
UNION ALL
SELECT 'arrivals' AS feed, CAST(snapshot_ts AS DATE) AS capture_date, count(DISTINCT snapshot_file) AS files, count(*) AS records
FROM arrivals_raw GROUP BY 1, 2
UNION ALL
SELECT 'tubestatus' AS feed, CAST(snapshot_ts AS DATE) AS capture_date, count(DISTINCT snapshot_file) AS files, count(*) AS records
FROM tubestatus_raw GROUP BY 1, 2
