-- Lag of each station's reported time behind its snapshots.
WITH props AS (SELECT snapshot_ts, id AS station_id, p.key AS key, p.value AS value, p.modified AS modified
    FROM (SELECT snapshot_ts, id, UNNEST(additionalProperties) AS p FROM bikepoint_raw))
, l AS (SELECT station_id, snapshot_ts, CAST(floor((epoch_us(snapshot_ts) - epoch_us((CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(modified AS TIMESTAMPTZ) END))) / 1000000.0) AS BIGINT) AS lag
        FROM props WHERE key = 'NbBikes' AND (CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(modified AS TIMESTAMPTZ) END) IS NOT NULL)
SELECT station_id, count(DISTINCT snapshot_ts) AS snapshots, count(DISTINCT snapshot_ts) FILTER (lag > 3600) AS stale_snapshots,
       max(lag) AS max_lag_seconds
FROM l GROUP BY station_id
