WITH seen AS (
  SELECT DISTINCT c.folder_name, s.date, s.device_id, s.datetime, c.place_id
  FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id AND s.rssi <= c.rssi_fx
  WHERE s.randomized = '1' AND s.device_id IS NOT NULL
), steps AS (
  SELECT *, lag(place_id) OVER (PARTITION BY folder_name, date, device_id ORDER BY datetime, place_id) AS origin FROM seen
)
SELECT folder_name, date, origin, place_id AS destination, count(*) AS moves, count(DISTINCT device_id) AS devices
FROM steps WHERE origin <> place_id GROUP BY ALL
