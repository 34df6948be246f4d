WITH kept AS (SELECT DISTINCT c.folder_name, c.place_id, s.device_id, s.datetime::TIMESTAMP AS t, s.date FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id AND s.rssi <= c.rssi_fx WHERE s.randomized = '1'), marked AS (
  SELECT *, t - lag(t) OVER w > INTERVAL 30 MINUTE AS again FROM (SELECT DISTINCT folder_name, place_id, device_id, t FROM kept WHERE device_id IS NOT NULL) WINDOW w AS (PARTITION BY folder_name, place_id, device_id ORDER BY t)
), numbered AS (
  SELECT *, count(*) FILTER (again) OVER (PARTITION BY folder_name, place_id, device_id ORDER BY t) AS stay FROM marked
), stays AS (
  SELECT folder_name, place_id, device_id, min(t) AS a, max(t) AS b FROM numbered GROUP BY folder_name, place_id, device_id, stay
)
SELECT folder_name, place_id, strftime(a, '%Y-%m-%d') AS date, count(*) AS stays, count(DISTINCT device_id) AS devices,
       median(epoch(b - a) / 60) AS median_minutes
FROM stays GROUP BY ALL
