-- Headways per stop and line from each visit's latest prediction.
WITH latest AS (
    SELECT id, naptanId AS naptan_id, vehicleId AS vehicle_id, lineId AS line_id, snapshot_ts, timeToStation AS time_to_station,
           (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected_arrival
    FROM arrivals_raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, landed_at DESC, expectedArrival ASC NULLS LAST, timeToStation ASC NULLS LAST,
        naptanId ASC NULLS LAST, vehicleId ASC NULLS LAST, lineId ASC NULLS LAST) = 1
),
g AS (SELECT naptan_id, line_id, epoch(expected_arrival) - epoch(lag(expected_arrival) OVER (
          PARTITION BY naptan_id, line_id, CAST(expected_arrival AS DATE) ORDER BY expected_arrival, id)) AS gap
      FROM latest WHERE naptan_id IS NOT NULL AND line_id IS NOT NULL AND expected_arrival IS NOT NULL)
SELECT naptan_id, line_id, count(*) AS visits, count(gap) AS headways, avg(gap) AS mean_headway_seconds,
       CAST(max(gap) AS BIGINT) AS max_headway_seconds
FROM g GROUP BY naptan_id, line_id
