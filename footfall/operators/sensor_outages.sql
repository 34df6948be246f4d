WITH units AS (SELECT DISTINCT unit_id FROM unit_config),
seen AS (SELECT DISTINCT unit_id, datetime[1:10] AS date, datetime[12:13]::INT * 60 + datetime[15:16]::INT - 360 AS m FROM sightings JOIN units USING (unit_id)),
minutes AS (
  SELECT u.unit_id, d.date, r.m FROM units u, (SELECT DISTINCT date FROM seen) d, (SELECT unnest(range(780)) AS m) r
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.unit_id = u.unit_id AND s.date = d.date AND s.m = r.m)
), runs AS (SELECT *, m - row_number() OVER (PARTITION BY unit_id, date ORDER BY m) AS run FROM minutes)
SELECT unit_id, date, strftime(date::TIMESTAMP + to_minutes(360 + min(m)::INT), '%Y-%m-%d %H:%M:%S') AS first_minute,
  strftime(date::TIMESTAMP + to_minutes(360 + max(m)::INT), '%Y-%m-%d %H:%M:%S') AS last_minute, count(*)::INT AS minutes
FROM runs GROUP BY unit_id, date, run HAVING count(*) >= 60
