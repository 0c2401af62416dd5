-- Visits, stops and lines per vehicle and day.
WITH arr_fact AS (
    SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
           lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END)), '%Y%m%d%H') AS INTEGER) AS time_id, (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected
    FROM arrivals_raw
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
        vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1
)
SELECT vehicle_id, CAST(TRY_STRPTIME(lpad(CAST(time_id AS VARCHAR), 10, '0'), '%Y%m%d%H') AS DATE) AS date, count(*) AS visits, count(DISTINCT station_id) AS stops,
       list_sort(list_distinct(list(line_id) FILTER (line_id IS NOT NULL))) AS lines, min(time_id) AS first_time_id, max(time_id) AS last_time_id
FROM arr_fact WHERE vehicle_id IS NOT NULL AND time_id IS NOT NULL GROUP BY ALL
