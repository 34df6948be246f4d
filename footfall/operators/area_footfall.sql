-- Distinct devices per project area and day over the area's units.
WITH kept AS (
    SELECT c.folder_name, s.unit_id, s.date, s.device_id
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
)
SELECT folder_name, area, date, count(*) AS n FROM (
    SELECT DISTINCT k.folder_name, a.area, k.date, k.device_id
    FROM kept k JOIN area_config a ON k.folder_name = a.folder_name AND k.unit_id = a.unit_id
) GROUP BY ALL
