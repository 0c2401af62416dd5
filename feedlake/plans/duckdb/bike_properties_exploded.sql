-- One row per bike station property element.
SELECT snapshot_file, snapshot_ts, id AS station_id, commonName AS station_name,
       p.key AS key, p.value AS value, p.modified AS modified
FROM (SELECT snapshot_file, snapshot_ts, id, commonName, UNNEST(additionalProperties) AS p FROM bikepoint_raw)
