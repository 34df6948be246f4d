-- Device-minutes per configured unit and panel day: distinct devices per minute of 06:00-18:59, summed.
WITH kept AS (
    SELECT c.folder_name, s.unit_id, s.date, s.datetime, s.device_id
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
), days AS (
    SELECT DISTINCT folder_name, date FROM kept
), units AS (
    SELECT DISTINCT folder_name, unit_id FROM unit_config
), seen AS (
    SELECT folder_name, date, unit_id, count(*) AS total FROM (
        SELECT DISTINCT folder_name, date, unit_id, substr(datetime, 12, 5) AS hm, device_id
        FROM kept WHERE CAST(substr(datetime, 12, 2) AS INTEGER) BETWEEN 6 AND 18
    ) GROUP BY ALL
)
SELECT d.folder_name, d.date, u.unit_id AS unique_id, coalesce(seen.total, 0) AS total
FROM days d JOIN units u ON d.folder_name = u.folder_name
LEFT JOIN seen ON seen.folder_name = d.folder_name AND seen.date = d.date AND seen.unit_id = u.unit_id
