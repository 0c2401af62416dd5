-- Capture slots of the week with no file, per feed folder.
WITH rows AS (SELECT 'bikepoint' AS feed, snapshot_file, snapshot_ts, landed_at FROM bikepoint_raw
    UNION ALL SELECT 'arrivals', snapshot_file, snapshot_ts, landed_at FROM arrivals_raw
    UNION ALL SELECT 'tubestatus', snapshot_file, snapshot_ts, landed_at FROM tubestatus_raw),
inv AS (SELECT feed, snapshot_file,
        CASE WHEN feed = 'arrivals' THEN nullif(regexp_extract(snapshot_file, '(?:^|/)raw/arrivals/([^/]+)/', 1), '') END AS folder,
        min(snapshot_ts) AS snapshot_ts, min(landed_at) AS landed_at,
        CAST(floor((epoch_us(min(landed_at)) - epoch_us(min(snapshot_ts))) / 1000000.0) AS BIGINT) AS delay_seconds,
        count(*) AS records FROM rows GROUP BY feed, snapshot_file)
, slots AS (SELECT UNNEST(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-08 23:45:00+00', INTERVAL 15 MINUTE)) AS slot_start),
src AS (SELECT DISTINCT feed, folder FROM inv)
SELECT s.feed, s.folder, t.slot_start FROM src s CROSS JOIN slots t
WHERE NOT EXISTS (SELECT 1 FROM inv i WHERE i.feed = s.feed AND i.folder IS NOT DISTINCT FROM s.folder
                  AND i.snapshot_ts >= t.slot_start AND i.snapshot_ts < t.slot_start + INTERVAL 15 MINUTE)
