-- Dense 5-minute panel: distinct (minute, device) pairs per unit and bucket from 06:00, zero where none.
WITH kept AS (
    SELECT c.folder_name, s.unit_id, s.date, s.datetime, s.device_id
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
), days AS (
    SELECT DISTINCT folder_name, date FROM kept
), units AS (
    SELECT DISTINCT folder_name, unit_id FROM unit_config
), seen AS (
    SELECT folder_name, date, unit_id, t, count(*) AS y FROM (
        SELECT DISTINCT folder_name, date, unit_id, substr(datetime, 12, 5) AS hm, device_id,
               (CAST(substr(datetime, 12, 2) AS INTEGER) * 60 + CAST(substr(datetime, 15, 2) AS INTEGER) - 360) // 5 AS t
        FROM kept WHERE CAST(substr(datetime, 12, 2) AS INTEGER) BETWEEN 6 AND 18
    ) GROUP BY ALL
)
SELECT d.folder_name, d.date, u.unit_id AS unique_id,
       d.date || ' ' || lpad(CAST((360 + 5 * b.t) // 60 AS VARCHAR), 2, '0') || ':'
              || lpad(CAST((360 + 5 * b.t) % 60 AS VARCHAR), 2, '0') || ':00' AS bucket,
       CAST(b.t AS INTEGER) AS t, coalesce(seen.y, 0) AS y
FROM days d JOIN units u ON d.folder_name = u.folder_name CROSS JOIN range(156) AS b(t)
LEFT JOIN seen ON seen.folder_name = d.folder_name AND seen.date = d.date AND seen.unit_id = u.unit_id
              AND seen.t = b.t
