-- Error of earlier predictions against each visit's last prediction, per stop, line and lead time.
WITH rows AS (SELECT DISTINCT id, lineId, naptanId, snapshot_ts, (CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS expected FROM arrivals_raw
              WHERE id IS NOT NULL AND lineId IS NOT NULL AND year((CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END)) >= 2000),
final AS (SELECT id, snapshot_ts AS final_snapshot, expected AS final_expected FROM rows
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, expected DESC) = 1),
e AS (SELECT r.naptanId AS naptan_id, r.lineId AS line_id,
             CAST(floor(epoch(r.expected)) AS BIGINT) - CAST(floor(epoch(r.snapshot_ts)) AS BIGINT) AS lead,
             CAST(floor(epoch(f.final_expected)) AS BIGINT) - CAST(floor(epoch(r.expected)) AS BIGINT) AS err
      FROM rows r JOIN final f USING (id) WHERE r.snapshot_ts < f.final_snapshot)
SELECT naptan_id, line_id, CASE WHEN lead < 0 THEN 'past' WHEN lead >= 0 AND lead < 120 THEN '0-120' WHEN lead >= 120 AND lead < 300 THEN '120-300' WHEN lead >= 300 AND lead < 600 THEN '300-600' WHEN lead >= 600 AND lead < 1200 THEN '600-1200' WHEN lead >= 1200 AND lead < 1800 THEN '1200-1800' WHEN lead >= 1800 AND lead < 3600 THEN '1800-3600' ELSE '3600+' END AS lead_bucket, count(*) AS predictions, avg(abs(err)) AS mae_seconds,
       avg(err) AS mean_error_seconds, max(abs(err)) AS max_abs_error_seconds
FROM e GROUP BY ALL
