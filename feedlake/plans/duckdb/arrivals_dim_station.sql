-- One row per stop id, earliest snapshot's name.
SELECT naptanId AS station_id, stationName AS station_name FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY naptanId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, stationName NULLS FIRST) = 1
