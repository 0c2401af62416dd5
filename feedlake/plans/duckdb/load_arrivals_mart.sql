-- Load counts of the arrivals mart into an empty lake: every distinct row id is new.
SELECT feed, table_name, batch_rows, batch_rows AS new_rows FROM (
SELECT 'arrivals' AS feed, 'dim_vehicle' AS table_name, count(DISTINCT sha256(concat_ws('||', vehicle_id))) AS batch_rows
FROM (
SELECT DISTINCT vehicleId AS vehicle_id FROM arrivals_raw WHERE vehicleId IS NOT NULL
) AS t
UNION ALL
SELECT 'arrivals' AS feed, 'dim_line' AS table_name, count(DISTINCT sha256(concat_ws('||', line_id, line_name, mode))) AS batch_rows
FROM (
SELECT lineId AS line_id, lineName AS line_name, modeName AS mode FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY lineId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, lineName NULLS FIRST, modeName NULLS FIRST) = 1
) AS t
UNION ALL
SELECT 'arrivals' AS feed, 'dim_station' AS table_name, count(DISTINCT sha256(concat_ws('||', station_id, station_name))) AS batch_rows
FROM (
SELECT naptanId AS station_id, stationName AS station_name FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY naptanId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, stationName NULLS FIRST) = 1
) AS t
UNION ALL
SELECT 'arrivals' AS feed, 'dim_time' AS table_name, count(DISTINCT sha256(concat_ws('||', time_id, year, month, day, hour, date))) AS batch_rows
FROM (
WITH hours AS (SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS h FROM arrivals_raw)
SELECT TRY_CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_id, CAST(year(h) AS INTEGER) AS year,
       CAST(month(h) AS INTEGER) AS month, CAST(day(h) AS INTEGER) AS day, CAST(hour(h) AS INTEGER) AS hour,
       CAST(h AS DATE) AS date
FROM hours
) AS t
UNION ALL
SELECT 'arrivals' AS feed, 'fact_arrival' AS table_name, count(DISTINCT sha256(concat_ws('||', fact_arrival_id, station_id, vehicle_id, time_to_station, line_id, time_id))) AS batch_rows
FROM (
SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
       lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS time_id
FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
    vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1
) AS t
) AS a
