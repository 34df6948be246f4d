-- The hour with most distinct devices per place and day (ties: earliest hour).
WITH kept AS (
    SELECT c.folder_name, c.place_id, s.date, hour(CAST(s.datetime AS TIMESTAMP)) AS hour, s.device_id
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
),
h AS (SELECT folder_name, place_id, date, hour, count(*) AS n
      FROM (SELECT DISTINCT folder_name, place_id, date, hour, device_id FROM kept) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY folder_name, place_id, date ORDER BY n DESC, hour) AS r FROM h)
SELECT folder_name, place_id, date, CAST(hour AS INTEGER) AS hour, n FROM ranked WHERE r = 1
