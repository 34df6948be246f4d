WITH kept AS (SELECT DISTINCT c.folder_name, c.place_id, s.device_id, s.datetime::TIMESTAMP AS t, s.date FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id AND s.rssi <= c.rssi_fx WHERE s.randomized = '1'), fixed AS (
  SELECT device_id FROM kept WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT date) >= 14
), counted AS (
  SELECT folder_name, place_id, date, count(DISTINCT coalesce(device_id, '')) AS n,
         count(DISTINCT device_id) FILTER (device_id IN (FROM fixed)) AS n_fixed
  FROM kept GROUP BY ALL
)
SELECT *, n - n_fixed AS visitors FROM counted
