-- Unique devices per unit, day and bucket at five grains, fanned out to the config attributes of the unit's
-- kept sightings of the day. DISTINCT keeps one NULL device, so a null device counts once.
WITH kept AS (
    SELECT c.folder_name, c.user_id, c.place_id, s.unit_id, s.date, s.device_id,
           CAST(s.datetime AS TIMESTAMP) AS ts
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
),
attrs AS (SELECT DISTINCT unit_id AS unique_id, date, folder_name, user_id, place_id FROM kept),
rows_ AS (
    SELECT unit_id AS unique_id, date, device_id,
           CAST(hour(ts) AS VARCHAR) AS b_hourly,
           strftime(time_bucket(INTERVAL '30 minutes', ts), '%Y-%m-%d %H:%M:%S') AS b_30,
           strftime(time_bucket(INTERVAL '10 minutes', ts), '%Y-%m-%d %H:%M:%S') AS b_10,
           strftime(date_trunc('minute', ts), '%Y-%m-%d %H:%M:%S') AS b_1
    FROM kept
),
counts AS (
    SELECT 'daily' AS grain, unique_id, date, '' AS bucket, count(*) AS n
      FROM (SELECT DISTINCT unique_id, date, device_id FROM rows_) GROUP BY unique_id, date
    UNION ALL
    SELECT 'hourly', unique_id, date, b_hourly, count(*)
      FROM (SELECT DISTINCT unique_id, date, b_hourly, device_id FROM rows_) GROUP BY unique_id, date, b_hourly
    UNION ALL
    SELECT '30min', unique_id, date, b_30, count(*)
      FROM (SELECT DISTINCT unique_id, date, b_30, device_id FROM rows_) GROUP BY unique_id, date, b_30
    UNION ALL
    SELECT '10min', unique_id, date, b_10, count(*)
      FROM (SELECT DISTINCT unique_id, date, b_10, device_id FROM rows_) GROUP BY unique_id, date, b_10
    UNION ALL
    SELECT '1min', unique_id, date, b_1, count(*)
      FROM (SELECT DISTINCT unique_id, date, b_1, device_id FROM rows_) GROUP BY unique_id, date, b_1
)
SELECT c.grain, a.folder_name, a.user_id, a.place_id, c.unique_id, c.date, c.bucket, c.n
FROM counts c JOIN attrs a ON c.unique_id = a.unique_id AND c.date = a.date
