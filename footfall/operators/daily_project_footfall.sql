-- Distinct devices per project and day, and the place with most distinct devices (ties: smallest id).
WITH kept AS (
    SELECT c.folder_name, c.place_id, s.date, s.device_id
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
),
proj AS (SELECT folder_name, date, count(*) AS devices
         FROM (SELECT DISTINCT folder_name, date, device_id FROM kept) GROUP BY ALL),
place AS (SELECT folder_name, date, place_id, count(*) AS n
          FROM (SELECT DISTINCT folder_name, date, place_id, device_id FROM kept) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY folder_name, date ORDER BY n DESC, place_id) AS r FROM place)
SELECT p.folder_name, p.date, p.devices, r.place_id AS top_place, r.n AS top_devices
FROM proj p JOIN ranked r ON p.folder_name = r.folder_name AND p.date = r.date AND r.r = 1
