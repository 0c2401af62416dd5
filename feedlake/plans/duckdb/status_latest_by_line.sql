-- Each line's statuses in its latest snapshot.
WITH e AS (SELECT id, snapshot_ts, name, UNNEST(CASE WHEN len(lineStatuses) > 0 THEN lineStatuses ELSE [NULL] END) AS s
           FROM (SELECT * REPLACE (coalesce(lineStatuses, []) AS lineStatuses) FROM tubestatus_raw) WHERE id IS NOT NULL),
sets AS (SELECT id, snapshot_ts, min(name) AS line_name,
                coalesce(list_sort(list_distinct(list(s.statusSeverityDescription) FILTER (s.statusSeverityDescription IS NOT NULL))), []) AS statuses,
                min(s.statusSeverity) AS worst_severity FROM e GROUP BY id, snapshot_ts)
SELECT id AS line_id, line_name, snapshot_ts, statuses, worst_severity FROM sets
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC) = 1
