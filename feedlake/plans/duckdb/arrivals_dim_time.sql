-- Hours of every predicted arrival.
WITH hours AS (SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(expectedArrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(expectedArrival AS TIMESTAMPTZ) END) AS h FROM arrivals_raw)
SELECT TRY_CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_id, CAST(year(h) AS INTEGER) AS year,
       CAST(month(h) AS INTEGER) AS month, CAST(day(h) AS INTEGER) AS day, CAST(hour(h) AS INTEGER) AS hour,
       CAST(h AS DATE) AS date
FROM hours
