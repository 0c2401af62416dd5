-- Records emitted more than once within one file.
WITH g AS (SELECT 'bikepoint' AS feed, snapshot_file, count(*) AS n FROM bikepoint_raw GROUP BY snapshot_file, snapshot_ts, landed_at, id, commonName, additionalProperties
    UNION ALL SELECT 'arrivals', snapshot_file, count(*) FROM arrivals_raw GROUP BY snapshot_file, snapshot_ts, landed_at, id, operationType, vehicleId, naptanId, stationName, lineId, lineName, platformName, direction, destinationName, timestamp, timeToStation, currentLocation, towards, expectedArrival, timeToLive, modeName
    UNION ALL SELECT 'tubestatus', snapshot_file, count(*) FROM tubestatus_raw GROUP BY snapshot_file, snapshot_ts, landed_at, id, name, modeName, lineStatuses)
SELECT feed, snapshot_file, CAST(sum(n) - count(*) AS BIGINT) AS extra_records FROM g GROUP BY feed, snapshot_file HAVING sum(n) > count(*)
