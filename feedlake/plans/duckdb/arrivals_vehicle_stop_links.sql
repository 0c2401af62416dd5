-- Consecutive stops per vehicle and line, at most an hour apart.
WITH arr_fact AS (
    SELECT id AS fact_arrival_id, naptanId AS station_id, vehicleId AS vehicle_id, timeToStation AS time_to_station,
           lineId AS line_id, TRY_CAST(strftime(date_trunc('hour', (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END)), '%Y%m%d%H') AS INTEGER) AS time_id, (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected
    FROM arrivals_raw
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, expectedArrival NULLS FIRST, naptanId NULLS FIRST,
        vehicleId NULLS FIRST, timeToStation NULLS FIRST, lineId NULLS FIRST) = 1
),
o AS (SELECT line_id, station_id, expected,
             lag(station_id) OVER w AS prev_stop, lag(expected) OVER w AS prev_at
      FROM arr_fact WHERE vehicle_id IS NOT NULL AND line_id IS NOT NULL AND station_id IS NOT NULL
           AND fact_arrival_id IS NOT NULL AND expected IS NOT NULL
      WINDOW w AS (PARTITION BY vehicle_id, line_id ORDER BY expected, fact_arrival_id))
SELECT line_id, prev_stop AS from_stop, station_id AS to_stop, count(*) AS links FROM o
WHERE prev_stop IS NOT NULL AND prev_stop <> station_id AND epoch_us(expected) - epoch_us(prev_at) <= 3600000000
GROUP BY ALL
