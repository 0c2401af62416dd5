-- Visits whose stop was captured again after their last snapshot and before they were due.
WITH latest AS (
    SELECT id, naptanId AS naptan_id, vehicleId AS vehicle_id, lineId AS line_id, snapshot_ts, timeToStation AS time_to_station,
           (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected_arrival
    FROM arrivals_raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, landed_at DESC, expectedArrival ASC NULLS LAST, timeToStation ASC NULLS LAST,
        naptanId ASC NULLS LAST, vehicleId ASC NULLS LAST, lineId ASC NULLS LAST) = 1
),
missing AS (
    SELECT l.*, min(c.captured) AS missing_at
    FROM latest l JOIN (SELECT DISTINCT naptanId, snapshot_ts AS captured FROM arrivals_raw) c
      ON c.naptanId = l.naptan_id AND c.captured > l.snapshot_ts AND c.captured < l.expected_arrival
    GROUP BY ALL
)
SELECT id, naptan_id, line_id, vehicle_id, snapshot_ts AS last_seen, missing_at, expected_arrival,
       CAST(floor((epoch_us(expected_arrival) - epoch_us(missing_at)) / 1000000) AS BIGINT) AS due_in_seconds
FROM missing
