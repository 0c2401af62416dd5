-- One reading per (station, name, property modified time), six fields as text.
WITH props AS (
    SELECT snapshot_ts, id AS station_id, commonName AS station_name, p.key AS key, p.value AS value, p.modified AS modified
    FROM (SELECT snapshot_ts, id, commonName, UNNEST(additionalProperties) AS p FROM bikepoint_raw)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, station_name, modified, key
                                 ORDER BY (value IS NULL), snapshot_ts, value) AS rn
    FROM props
)
SELECT station_id, station_name, modified, min(snapshot_ts) AS snapshot_ts,
       max(CASE WHEN rn = 1 AND key = 'TerminalName' THEN value END) AS terminal_name,
       max(CASE WHEN rn = 1 AND key = 'NbBikes' THEN value END) AS nb_bikes,
       max(CASE WHEN rn = 1 AND key = 'NbEmptyDocks' THEN value END) AS nb_empty_docks,
       max(CASE WHEN rn = 1 AND key = 'NbDocks' THEN value END) AS nb_docks,
       max(CASE WHEN rn = 1 AND key = 'NbStandardBikes' THEN value END) AS nb_standard_bikes,
       max(CASE WHEN rn = 1 AND key = 'NbEBikes' THEN value END) AS nb_ebikes
FROM ranked
GROUP BY station_id, station_name, modified
