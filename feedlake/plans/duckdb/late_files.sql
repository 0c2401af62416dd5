-- Files landing over an hour late, with newer files that landed first.
WITH rows AS (SELECT 'bikepoint' AS feed, snapshot_file, snapshot_ts, landed_at FROM bikepoint_raw
    UNION ALL SELECT 'arrivals', snapshot_file, snapshot_ts, landed_at FROM arrivals_raw
    UNION ALL SELECT 'tubestatus', snapshot_file, snapshot_ts, landed_at FROM tubestatus_raw),
inv AS (SELECT feed, snapshot_file,
        CASE WHEN feed = 'arrivals' THEN nullif(regexp_extract(snapshot_file, '(?:^|/)raw/arrivals/([^/]+)/', 1), '') END AS folder,
        min(snapshot_ts) AS snapshot_ts, min(landed_at) AS landed_at,
        CAST(floor((epoch_us(min(landed_at)) - epoch_us(min(snapshot_ts))) / 1000000.0) AS BIGINT) AS delay_seconds,
        count(*) AS records FROM rows GROUP BY feed, snapshot_file)
SELECT l.feed, l.snapshot_file, l.snapshot_ts, l.landed_at, l.delay_seconds,
       (SELECT count(*) FROM inv g WHERE g.feed = l.feed AND g.folder IS NOT DISTINCT FROM l.folder
        AND g.snapshot_ts > l.snapshot_ts AND g.landed_at < l.landed_at) AS overtaken_by
FROM inv l WHERE l.delay_seconds > 3600
