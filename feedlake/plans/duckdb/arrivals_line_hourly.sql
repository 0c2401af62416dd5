-- Visits per line and hour from the arrival fact.
WITH arr_fact AS (
    SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
           lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END)), '%Y%m%d%H') AS INTEGER) AS time_id, (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected
    FROM arrivals_raw
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
        vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1
),
dim_line AS (SELECT lineId AS line_id, lineName AS line_name, modeName AS mode FROM arrivals_raw
    QUALIFY row_number() OVER (PARTITION BY lineId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, lineName NULLS FIRST, modeName NULLS FIRST) = 1)
SELECT f.line_id, d.line_name, d.mode, f.time_id, count(*) AS visits, count(DISTINCT f.station_id) AS stops,
       count(DISTINCT f.vehicle_id) AS vehicles
FROM arr_fact f LEFT JOIN dim_line d ON f.line_id IS NOT DISTINCT FROM d.line_id
GROUP BY f.line_id, d.line_name, d.mode, f.time_id
