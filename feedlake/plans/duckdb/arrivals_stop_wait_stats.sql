-- Time-to-arrival spread per stop and line from the fact.
WITH arr_fact AS (
    SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
           lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END)), '%Y%m%d%H') AS INTEGER) AS time_id, (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected
    FROM arrivals_raw
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
        vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1
),
dim_station AS (SELECT naptanId AS station_id, stationName AS station_name FROM arrivals_raw
    QUALIFY row_number() OVER (PARTITION BY naptanId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, stationName NULLS FIRST) = 1)
SELECT f.station_id, d.station_name, f.line_id, count(*) AS predictions, min(f.time_to_station) AS min_seconds,
       max(f.time_to_station) AS max_seconds, avg(f.time_to_station) AS mean_seconds
FROM arr_fact f LEFT JOIN dim_station d ON f.station_id = d.station_id
WHERE f.station_id IS NOT NULL AND f.line_id IS NOT NULL AND f.time_to_station IS NOT NULL
GROUP BY f.station_id, d.station_name, f.line_id
