-- Re-saved files: same records as a file of the same source captured 1-60 s earlier.
WITH r AS (SELECT 'bikepoint' AS feed, snapshot_file, snapshot_ts, CAST(ROW(id, commonName, additionalProperties) AS VARCHAR) AS c FROM bikepoint_raw
    UNION ALL SELECT 'arrivals' AS feed, snapshot_file, snapshot_ts, CAST(ROW(id, operationType, vehicleId, naptanId, stationName, lineId, lineName, platformName, direction, destinationName, timestamp, timeToStation, currentLocation, towards, expectedArrival, timeToLive, modeName) AS VARCHAR) AS c FROM arrivals_raw
    UNION ALL SELECT 'tubestatus' AS feed, snapshot_file, snapshot_ts, CAST(ROW(id, name, modeName, lineStatuses) AS VARCHAR) AS c FROM tubestatus_raw),
f AS (SELECT feed, snapshot_file,
        CASE WHEN feed = 'arrivals' THEN nullif(regexp_extract(snapshot_file, '(?:^|/)raw/arrivals/([^/]+)/', 1), '') END AS folder,
        min(snapshot_ts) AS ts, count(*) AS records, list_sort(list(c)) AS content FROM r GROUP BY feed, snapshot_file)
SELECT a.feed, a.snapshot_file, arg_min(b.snapshot_file, b.ts) AS original_file, a.records
FROM f a JOIN f b ON a.feed = b.feed AND a.folder IS NOT DISTINCT FROM b.folder AND a.content = b.content
     AND a.snapshot_file <> b.snapshot_file
     AND epoch_us(a.ts) - epoch_us(b.ts) BETWEEN 1000000 AND 60000000
GROUP BY a.feed, a.snapshot_file, a.records
