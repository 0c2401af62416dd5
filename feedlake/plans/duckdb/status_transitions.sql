-- Changes in each line's set of status descriptions.
WITH e AS (SELECT id, snapshot_ts, name, UNNEST(CASE WHEN len(lineStatuses) > 0 THEN lineStatuses ELSE [NULL] END) AS s
           FROM (SELECT * REPLACE (coalesce(lineStatuses, []) AS lineStatuses) FROM tubestatus_raw) WHERE id IS NOT NULL),
sets AS (SELECT id, snapshot_ts, min(name) AS line_name,
                coalesce(list_sort(list_distinct(list(s.statusSeverityDescription) FILTER (s.statusSeverityDescription IS NOT NULL))), []) AS statuses,
                min(s.statusSeverity) AS worst_severity FROM e GROUP BY id, snapshot_ts)
, t AS (SELECT id AS line_id, snapshot_ts, lag(statuses) OVER w AS from_statuses, statuses AS to_statuses,
              row_number() OVER w AS rn FROM sets WINDOW w AS (PARTITION BY id ORDER BY snapshot_ts))
SELECT line_id, snapshot_ts, from_statuses, to_statuses FROM t WHERE rn = 1 OR from_statuses <> to_statuses
