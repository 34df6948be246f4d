-- Daily unit-mode beacon counts with the year and month folder values.
WITH kept AS (
    SELECT c.folder_name, c.user_id, c.place_id, s.unit_id, s.date, s.device_id
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
),
attrs AS (SELECT DISTINCT unit_id, date, folder_name, user_id, place_id FROM kept),
n AS (SELECT unit_id, date, count(*) AS daily_count FROM (SELECT DISTINCT unit_id, date, device_id FROM kept) GROUP BY ALL)
SELECT substr(a.date, 1, 4) AS year, substr(a.date, 1, 7) AS month, a.date, a.folder_name, a.user_id, a.place_id,
       a.unit_id, n.daily_count
FROM n JOIN attrs a USING (unit_id, date)
