-- Fact rows whose non-null key is missing from its dimension, per foreign key.
SELECT 'fact_bike' AS fact_table, 'station_id' AS key_column,
       count(*) FILTER (f.station_id IS NOT NULL AND f.station_id NOT IN (SELECT station_id FROM (WITH pivoted AS (
    WITH props AS (
        SELECT snapshot_ts, id AS station_id, commonName AS station_name, p.key AS key, p.value AS value, p.modified AS modified
        FROM (SELECT snapshot_ts, id, commonName, UNNEST(additionalProperties) AS p FROM bikepoint_raw)
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY station_id, station_name, modified, key
                                     ORDER BY (value IS NULL), snapshot_ts, value) AS rn
        FROM props
    )
    SELECT station_id, station_name, modified, min(snapshot_ts) AS snapshot_ts,
           max(CASE WHEN rn = 1 AND key = 'TerminalName' THEN value END) AS terminal_name,
           max(CASE WHEN rn = 1 AND key = 'NbBikes' THEN value END) AS nb_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEmptyDocks' THEN value END) AS nb_empty_docks,
           max(CASE WHEN rn = 1 AND key = 'NbDocks' THEN value END) AS nb_docks,
           max(CASE WHEN rn = 1 AND key = 'NbStandardBikes' THEN value END) AS nb_standard_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEBikes' THEN value END) AS nb_ebikes
    FROM ranked
    GROUP BY station_id, station_name, modified
), complete AS (
    SELECT * FROM pivoted
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND modified IS NOT NULL
      AND terminal_name IS NOT NULL AND nb_bikes IS NOT NULL AND nb_empty_docks IS NOT NULL
      AND nb_docks IS NOT NULL AND nb_standard_bikes IS NOT NULL AND nb_ebikes IS NOT NULL
), winners AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY station_id, modified ORDER BY snapshot_ts, station_name) = 1
), typed AS (
    SELECT station_id, station_name, modified, snapshot_ts, terminal_name,
           CASE WHEN regexp_full_match(nb_bikes, '-?[0-9]+') THEN TRY_CAST(nb_bikes AS INTEGER) END AS bikes,
           CASE WHEN regexp_full_match(nb_empty_docks, '-?[0-9]+') THEN TRY_CAST(nb_empty_docks AS INTEGER) END AS empty_docks,
           CASE WHEN regexp_full_match(nb_docks, '-?[0-9]+') THEN TRY_CAST(nb_docks AS INTEGER) END AS total_docks,
           CASE WHEN regexp_full_match(nb_standard_bikes, '-?[0-9]+') THEN TRY_CAST(nb_standard_bikes AS INTEGER) END AS standard_bikes,
           CASE WHEN regexp_full_match(nb_ebikes, '-?[0-9]+') THEN TRY_CAST(nb_ebikes AS INTEGER) END AS ebikes
    FROM winners
), valid AS (
    SELECT * FROM typed
    WHERE empty_docks >= 0 AND total_docks >= 0 AND standard_bikes >= 0 AND ebikes >= 0
      AND CAST(bikes AS BIGINT) + CAST(empty_docks AS BIGINT) = CAST(total_docks AS BIGINT)
)
SELECT station_id, station_name FROM valid
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_ts, modified, station_name) = 1) AS d WHERE station_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.station_id IS NULL) AS null_keys
FROM (WITH pivoted AS (
    WITH props AS (
        SELECT snapshot_ts, id AS station_id, commonName AS station_name, p.key AS key, p.value AS value, p.modified AS modified
        FROM (SELECT snapshot_ts, id, commonName, UNNEST(additionalProperties) AS p FROM bikepoint_raw)
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY station_id, station_name, modified, key
                                     ORDER BY (value IS NULL), snapshot_ts, value) AS rn
        FROM props
    )
    SELECT station_id, station_name, modified, min(snapshot_ts) AS snapshot_ts,
           max(CASE WHEN rn = 1 AND key = 'TerminalName' THEN value END) AS terminal_name,
           max(CASE WHEN rn = 1 AND key = 'NbBikes' THEN value END) AS nb_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEmptyDocks' THEN value END) AS nb_empty_docks,
           max(CASE WHEN rn = 1 AND key = 'NbDocks' THEN value END) AS nb_docks,
           max(CASE WHEN rn = 1 AND key = 'NbStandardBikes' THEN value END) AS nb_standard_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEBikes' THEN value END) AS nb_ebikes
    FROM ranked
    GROUP BY station_id, station_name, modified
), complete AS (
    SELECT * FROM pivoted
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND modified IS NOT NULL
      AND terminal_name IS NOT NULL AND nb_bikes IS NOT NULL AND nb_empty_docks IS NOT NULL
      AND nb_docks IS NOT NULL AND nb_standard_bikes IS NOT NULL AND nb_ebikes IS NOT NULL
), winners AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY station_id, modified ORDER BY snapshot_ts, station_name) = 1
), typed AS (
    SELECT station_id, station_name, modified, snapshot_ts, terminal_name,
           CASE WHEN regexp_full_match(nb_bikes, '-?[0-9]+') THEN TRY_CAST(nb_bikes AS INTEGER) END AS bikes,
           CASE WHEN regexp_full_match(nb_empty_docks, '-?[0-9]+') THEN TRY_CAST(nb_empty_docks AS INTEGER) END AS empty_docks,
           CASE WHEN regexp_full_match(nb_docks, '-?[0-9]+') THEN TRY_CAST(nb_docks AS INTEGER) END AS total_docks,
           CASE WHEN regexp_full_match(nb_standard_bikes, '-?[0-9]+') THEN TRY_CAST(nb_standard_bikes AS INTEGER) END AS standard_bikes,
           CASE WHEN regexp_full_match(nb_ebikes, '-?[0-9]+') THEN TRY_CAST(nb_ebikes AS INTEGER) END AS ebikes
    FROM winners
), valid AS (
    SELECT * FROM typed
    WHERE empty_docks >= 0 AND total_docks >= 0 AND standard_bikes >= 0 AND ebikes >= 0
      AND CAST(bikes AS BIGINT) + CAST(empty_docks AS BIGINT) = CAST(total_docks AS BIGINT)
), keyed AS (
    SELECT *, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(modified AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS time_id FROM valid
), fact AS (
    SELECT station_id, bikes, empty_docks, total_docks, standard_bikes, ebikes, time_id FROM keyed
    QUALIFY row_number() OVER (PARTITION BY station_id, time_id ORDER BY snapshot_ts, modified,
        bikes NULLS FIRST, empty_docks NULLS FIRST, total_docks NULLS FIRST, standard_bikes NULLS FIRST, ebikes NULLS FIRST) = 1
)
SELECT * FROM fact) AS f
UNION ALL
SELECT 'fact_bike' AS fact_table, 'time_id' AS key_column,
       count(*) FILTER (f.time_id IS NOT NULL AND f.time_id NOT IN (SELECT time_id FROM (WITH pivoted AS (
    WITH props AS (
        SELECT snapshot_ts, id AS station_id, commonName AS station_name, p.key AS key, p.value AS value, p.modified AS modified
        FROM (SELECT snapshot_ts, id, commonName, UNNEST(additionalProperties) AS p FROM bikepoint_raw)
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY station_id, station_name, modified, key
                                     ORDER BY (value IS NULL), snapshot_ts, value) AS rn
        FROM props
    )
    SELECT station_id, station_name, modified, min(snapshot_ts) AS snapshot_ts,
           max(CASE WHEN rn = 1 AND key = 'TerminalName' THEN value END) AS terminal_name,
           max(CASE WHEN rn = 1 AND key = 'NbBikes' THEN value END) AS nb_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEmptyDocks' THEN value END) AS nb_empty_docks,
           max(CASE WHEN rn = 1 AND key = 'NbDocks' THEN value END) AS nb_docks,
           max(CASE WHEN rn = 1 AND key = 'NbStandardBikes' THEN value END) AS nb_standard_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEBikes' THEN value END) AS nb_ebikes
    FROM ranked
    GROUP BY station_id, station_name, modified
), complete AS (
    SELECT * FROM pivoted
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND modified IS NOT NULL
      AND terminal_name IS NOT NULL AND nb_bikes IS NOT NULL AND nb_empty_docks IS NOT NULL
      AND nb_docks IS NOT NULL AND nb_standard_bikes IS NOT NULL AND nb_ebikes IS NOT NULL
), winners AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY station_id, modified ORDER BY snapshot_ts, station_name) = 1
), typed AS (
    SELECT station_id, station_name, modified, snapshot_ts, terminal_name,
           CASE WHEN regexp_full_match(nb_bikes, '-?[0-9]+') THEN TRY_CAST(nb_bikes AS INTEGER) END AS bikes,
           CASE WHEN regexp_full_match(nb_empty_docks, '-?[0-9]+') THEN TRY_CAST(nb_empty_docks AS INTEGER) END AS empty_docks,
           CASE WHEN regexp_full_match(nb_docks, '-?[0-9]+') THEN TRY_CAST(nb_docks AS INTEGER) END AS total_docks,
           CASE WHEN regexp_full_match(nb_standard_bikes, '-?[0-9]+') THEN TRY_CAST(nb_standard_bikes AS INTEGER) END AS standard_bikes,
           CASE WHEN regexp_full_match(nb_ebikes, '-?[0-9]+') THEN TRY_CAST(nb_ebikes AS INTEGER) END AS ebikes
    FROM winners
), valid AS (
    SELECT * FROM typed
    WHERE empty_docks >= 0 AND total_docks >= 0 AND standard_bikes >= 0 AND ebikes >= 0
      AND CAST(bikes AS BIGINT) + CAST(empty_docks AS BIGINT) = CAST(total_docks AS BIGINT)
), hours AS (SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(modified AS TIMESTAMPTZ) END) AS h FROM valid)
SELECT CAST(h AS DATE) AS date, TRY_CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_id,
       CAST(year(h) AS INTEGER) AS year, CAST(month(h) AS INTEGER) AS month, CAST(day(h) AS INTEGER) AS day, CAST(hour(h) AS INTEGER) AS hour
FROM hours) AS d WHERE time_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.time_id IS NULL) AS null_keys
FROM (WITH pivoted AS (
    WITH props AS (
        SELECT snapshot_ts, id AS station_id, commonName AS station_name, p.key AS key, p.value AS value, p.modified AS modified
        FROM (SELECT snapshot_ts, id, commonName, UNNEST(additionalProperties) AS p FROM bikepoint_raw)
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY station_id, station_name, modified, key
                                     ORDER BY (value IS NULL), snapshot_ts, value) AS rn
        FROM props
    )
    SELECT station_id, station_name, modified, min(snapshot_ts) AS snapshot_ts,
           max(CASE WHEN rn = 1 AND key = 'TerminalName' THEN value END) AS terminal_name,
           max(CASE WHEN rn = 1 AND key = 'NbBikes' THEN value END) AS nb_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEmptyDocks' THEN value END) AS nb_empty_docks,
           max(CASE WHEN rn = 1 AND key = 'NbDocks' THEN value END) AS nb_docks,
           max(CASE WHEN rn = 1 AND key = 'NbStandardBikes' THEN value END) AS nb_standard_bikes,
           max(CASE WHEN rn = 1 AND key = 'NbEBikes' THEN value END) AS nb_ebikes
    FROM ranked
    GROUP BY station_id, station_name, modified
), complete AS (
    SELECT * FROM pivoted
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND modified IS NOT NULL
      AND terminal_name IS NOT NULL AND nb_bikes IS NOT NULL AND nb_empty_docks IS NOT NULL
      AND nb_docks IS NOT NULL AND nb_standard_bikes IS NOT NULL AND nb_ebikes IS NOT NULL
), winners AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY station_id, modified ORDER BY snapshot_ts, station_name) = 1
), typed AS (
    SELECT station_id, station_name, modified, snapshot_ts, terminal_name,
           CASE WHEN regexp_full_match(nb_bikes, '-?[0-9]+') THEN TRY_CAST(nb_bikes AS INTEGER) END AS bikes,
           CASE WHEN regexp_full_match(nb_empty_docks, '-?[0-9]+') THEN TRY_CAST(nb_empty_docks AS INTEGER) END AS empty_docks,
           CASE WHEN regexp_full_match(nb_docks, '-?[0-9]+') THEN TRY_CAST(nb_docks AS INTEGER) END AS total_docks,
           CASE WHEN regexp_full_match(nb_standard_bikes, '-?[0-9]+') THEN TRY_CAST(nb_standard_bikes AS INTEGER) END AS standard_bikes,
           CASE WHEN regexp_full_match(nb_ebikes, '-?[0-9]+') THEN TRY_CAST(nb_ebikes AS INTEGER) END AS ebikes
    FROM winners
), valid AS (
    SELECT * FROM typed
    WHERE empty_docks >= 0 AND total_docks >= 0 AND standard_bikes >= 0 AND ebikes >= 0
      AND CAST(bikes AS BIGINT) + CAST(empty_docks AS BIGINT) = CAST(total_docks AS BIGINT)
), keyed AS (
    SELECT *, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(modified AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS time_id FROM valid
), fact AS (
    SELECT station_id, bikes, empty_docks, total_docks, standard_bikes, ebikes, time_id FROM keyed
    QUALIFY row_number() OVER (PARTITION BY station_id, time_id ORDER BY snapshot_ts, modified,
        bikes NULLS FIRST, empty_docks NULLS FIRST, total_docks NULLS FIRST, standard_bikes NULLS FIRST, ebikes NULLS FIRST) = 1
)
SELECT * FROM fact) AS f
UNION ALL
SELECT 'fact_arrival' AS fact_table, 'station_id' AS key_column,
       count(*) FILTER (f.station_id IS NOT NULL AND f.station_id NOT IN (SELECT station_id FROM (SELECT naptanId AS station_id, stationName AS station_name FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY naptanId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, stationName NULLS FIRST) = 1) AS d WHERE station_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.station_id IS NULL) AS null_keys
FROM (SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
       lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS time_id
FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
    vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1) AS f
UNION ALL
SELECT 'fact_arrival' AS fact_table, 'vehicle_id' AS key_column,
       count(*) FILTER (f.vehicle_id IS NOT NULL AND f.vehicle_id NOT IN (SELECT vehicle_id FROM (SELECT DISTINCT vehicleId AS vehicle_id FROM arrivals_raw WHERE vehicleId IS NOT NULL) AS d WHERE vehicle_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.vehicle_id IS NULL) AS null_keys
FROM (SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
       lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS time_id
FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
    vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1) AS f
UNION ALL
SELECT 'fact_arrival' AS fact_table, 'line_id' AS key_column,
       count(*) FILTER (f.line_id IS NOT NULL AND f.line_id NOT IN (SELECT line_id FROM (SELECT lineId AS line_id, lineName AS line_name, modeName AS mode FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY lineId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, lineName NULLS FIRST, modeName NULLS FIRST) = 1) AS d WHERE line_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.line_id IS NULL) AS null_keys
FROM (SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
       lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS time_id
FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
    vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1) AS f
UNION ALL
SELECT 'fact_arrival' AS fact_table, 'time_id' AS key_column,
       count(*) FILTER (f.time_id IS NOT NULL AND f.time_id NOT IN (SELECT time_id FROM (WITH hours AS (SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS h FROM arrivals_raw)
SELECT TRY_CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_id, CAST(year(h) AS INTEGER) AS year,
       CAST(month(h) AS INTEGER) AS month, CAST(day(h) AS INTEGER) AS day, CAST(hour(h) AS INTEGER) AS hour,
       CAST(h AS DATE) AS date
FROM hours) AS d WHERE time_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.time_id IS NULL) AS null_keys
FROM (SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
       lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS time_id
FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
    vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1) AS f
UNION ALL
SELECT 'fact_status' AS fact_table, 'line_id' AS key_column,
       count(*) FILTER (f.line_id IS NOT NULL AND f.line_id NOT IN (SELECT line_id FROM (WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
SELECT line_id, line_name, mode FROM periods
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY snapshot_ts, start_time NULLS FIRST, line_name NULLS FIRST, mode NULLS FIRST) = 1) AS d WHERE line_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.line_id IS NULL) AS null_keys
FROM (WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
, keyed AS (SELECT *, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(start_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS start_time_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(end_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS end_time_id FROM periods),
fact AS (SELECT line_id, status, reason, start_time_id, end_time_id,
                sha256(concat_ws('||', line_id, start_time_id, end_time_id, status)) AS fact_tube_status_id FROM keyed
         QUALIFY row_number() OVER (PARTITION BY line_id, start_time_id, end_time_id, status
             ORDER BY snapshot_ts, start_time NULLS FIRST, end_time NULLS FIRST, reason NULLS FIRST) = 1)
SELECT * FROM fact) AS f
UNION ALL
SELECT 'fact_status' AS fact_table, 'start_time_id' AS key_column,
       count(*) FILTER (f.start_time_id IS NOT NULL AND f.start_time_id NOT IN (SELECT time_id FROM (WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
, ends AS (SELECT start_time AS t FROM periods WHERE start_time IS NOT NULL UNION ALL SELECT end_time FROM periods WHERE end_time IS NOT NULL)
, hours AS (SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(t AS TIMESTAMPTZ) END) AS h FROM ends)
SELECT TRY_CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_id, CAST(year(h) AS INTEGER) AS year,
       CAST(month(h) AS INTEGER) AS month, CAST(day(h) AS INTEGER) AS day, CAST(hour(h) AS INTEGER) AS hour,
       CAST(h AS DATE) AS date
FROM hours) AS d WHERE time_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.start_time_id IS NULL) AS null_keys
FROM (WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
, keyed AS (SELECT *, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(start_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS start_time_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(end_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS end_time_id FROM periods),
fact AS (SELECT line_id, status, reason, start_time_id, end_time_id,
                sha256(concat_ws('||', line_id, start_time_id, end_time_id, status)) AS fact_tube_status_id FROM keyed
         QUALIFY row_number() OVER (PARTITION BY line_id, start_time_id, end_time_id, status
             ORDER BY snapshot_ts, start_time NULLS FIRST, end_time NULLS FIRST, reason NULLS FIRST) = 1)
SELECT * FROM fact) AS f
UNION ALL
SELECT 'fact_status' AS fact_table, 'end_time_id' AS key_column,
       count(*) FILTER (f.end_time_id IS NOT NULL AND f.end_time_id NOT IN (SELECT time_id FROM (WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
, ends AS (SELECT start_time AS t FROM periods WHERE start_time IS NOT NULL UNION ALL SELECT end_time FROM periods WHERE end_time IS NOT NULL)
, hours AS (SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(t AS TIMESTAMPTZ) END) AS h FROM ends)
SELECT TRY_CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_id, CAST(year(h) AS INTEGER) AS year,
       CAST(month(h) AS INTEGER) AS month, CAST(day(h) AS INTEGER) AS day, CAST(hour(h) AS INTEGER) AS hour,
       CAST(h AS DATE) AS date
FROM hours) AS d WHERE time_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (f.end_time_id IS NULL) AS null_keys
FROM (WITH s AS (SELECT snapshot_file, snapshot_ts, name, modeName, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
p AS (SELECT snapshot_file, snapshot_ts, name, modeName, s.lineId AS line_id, s.statusSeverityDescription AS status,
             s.reason AS reason, UNNEST(s.validityPeriods) AS p FROM s),
periods AS (SELECT snapshot_file, snapshot_ts, name AS line_name, modeName AS mode, line_id, status, reason,
                   p.fromDate AS start_time, p.toDate AS end_time FROM p WHERE line_id IS NOT NULL)
, keyed AS (SELECT *, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(start_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS start_time_id, TRY_CAST(strftime(date_trunc('hour', CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(end_time AS TIMESTAMPTZ) END), '%Y%m%d%H') AS INTEGER) AS end_time_id FROM periods),
fact AS (SELECT line_id, status, reason, start_time_id, end_time_id,
                sha256(concat_ws('||', line_id, start_time_id, end_time_id, status)) AS fact_tube_status_id FROM keyed
         QUALIFY row_number() OVER (PARTITION BY line_id, start_time_id, end_time_id, status
             ORDER BY snapshot_ts, start_time NULLS FIRST, end_time NULLS FIRST, reason NULLS FIRST) = 1)
SELECT * FROM fact) AS f
