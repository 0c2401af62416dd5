-- Ten stops with the most raw prediction rows.
WITH c AS (SELECT naptanId AS naptan_id, count(*) AS rows FROM arrivals_raw WHERE naptanId IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, naptan_id) AS INTEGER) AS rank, naptan_id, rows,
       rows / (SELECT count(*) FROM arrivals_raw)::DOUBLE AS share
FROM c ORDER BY rows DESC, naptan_id LIMIT 10
