-- Versions of each station's name.
WITH n AS (SELECT id AS station_id, snapshot_ts, min(commonName) AS station_name FROM bikepoint_raw
           WHERE id IS NOT NULL AND commonName IS NOT NULL GROUP BY ALL),
s AS (SELECT *, lag(station_name) OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS prev FROM n),
v AS (SELECT station_id, station_name, snapshot_ts AS valid_from FROM s WHERE prev IS NULL OR prev <> station_name)
SELECT station_id, CAST(row_number() OVER w AS INTEGER) AS version, station_name, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY station_id ORDER BY valid_from)
