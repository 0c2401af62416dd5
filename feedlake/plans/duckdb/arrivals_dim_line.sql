-- One row per line id, earliest snapshot's name and mode.
SELECT lineId AS line_id, lineName AS line_name, modeName AS mode FROM arrivals_raw
QUALIFY row_number() OVER (PARTITION BY lineId ORDER BY snapshot_ts, expectedArrival NULLS FIRST, lineName NULLS FIRST, modeName NULLS FIRST) = 1
