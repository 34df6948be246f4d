-- Unique devices per configured GPS place, day and bucket (daily, hourly, 1-minute); a null id counts once.
WITH kept AS (
    SELECT g.place_id AS unique_id, g.date, g.adid, CAST(g.datetime AS TIMESTAMP) AS ts
    FROM gps_contacts g WHERE g.place_id IN (SELECT place_id FROM place_config)
),
rows_ AS (
    SELECT unique_id, date, adid, CAST(hour(ts) AS VARCHAR) AS b_hourly,
           strftime(date_trunc('minute', ts), '%Y-%m-%d %H:%M:%S') AS b_1
    FROM kept
)
SELECT 'daily' AS grain, unique_id, date, '' AS bucket, count(*) AS n
  FROM (SELECT DISTINCT unique_id, date, adid FROM rows_) GROUP BY unique_id, date
UNION ALL
SELECT 'hourly', unique_id, date, b_hourly, count(*)
  FROM (SELECT DISTINCT unique_id, date, b_hourly, adid FROM rows_) GROUP BY unique_id, date, b_hourly
UNION ALL
SELECT '1min', unique_id, date, b_1, count(*)
  FROM (SELECT DISTINCT unique_id, date, b_1, adid FROM rows_) GROUP BY unique_id, date, b_1
