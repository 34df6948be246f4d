-- Every analysis minute 06:00..18:59 of every date with sightings.
SELECT d.date,
       d.date || ' ' || lpad(CAST((360 + r.m) // 60 AS VARCHAR), 2, '0') || ':'
              || lpad(CAST((360 + r.m) % 60 AS VARCHAR), 2, '0') || ':00' AS minute
FROM (SELECT DISTINCT date FROM sightings) d CROSS JOIN range(780) AS r(m)
