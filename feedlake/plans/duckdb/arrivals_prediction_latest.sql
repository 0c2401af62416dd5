-- Latest snapshot's prediction per id.
WITH latest AS (
    SELECT id, naptanId AS naptan_id, vehicleId AS vehicle_id, lineId AS line_id, snapshot_ts, timeToStation AS time_to_station,
           (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected_arrival
    FROM arrivals_raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, landed_at DESC, expectedArrival ASC NULLS LAST, timeToStation ASC NULLS LAST,
        naptanId ASC NULLS LAST, vehicleId ASC NULLS LAST, lineId ASC NULLS LAST) = 1
)
SELECT * FROM latest
