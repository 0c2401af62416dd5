-- Data-quality counts per stop.
SELECT naptanId AS naptan_id, count(*) AS rows, count(*) FILTER (vehicleId IS NULL) AS null_vehicle,
       count(*) FILTER (lineId IS NULL) AS null_line, count(*) FILTER ((CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) IS NULL) AS bad_time,
       count(*) FILTER ((CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) IS NOT NULL AND regexp_matches(expectedArrival, '[+-]\d{2}:?\d{2}$')) AS offset_time,
       count(*) FILTER ((CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) IS NOT NULL AND year((CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END)) < 2000) AS early_time,
       count(*) FILTER (timeToStation < 0) AS negative_wait
FROM arrivals_raw GROUP BY naptanId
