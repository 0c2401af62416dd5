-- Statuses lost by the status mart.
WITH e AS (SELECT id, snapshot_ts, UNNEST(lineStatuses) AS s FROM tubestatus_raw),
c AS (SELECT id AS line, s.statusSeverityDescription AS status, snapshot_ts,
             CASE WHEN s.lineId IS NULL THEN 'no_line_id'
                  WHEN s.validityPeriods IS NULL OR len(s.validityPeriods) = 0 THEN 'no_period' END AS cause FROM e)
SELECT line, status, cause, count(*) AS elements, count(DISTINCT snapshot_ts) AS snapshots FROM c WHERE cause IS NOT NULL GROUP BY ALL
