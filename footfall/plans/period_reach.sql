WITH kept AS (
  SELECT c.folder_name, c.place_id, c.network_id, s.date::DATE AS day, coalesce(s.device_id, '') AS device
  FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id AND s.rssi <= c.rssi_fx WHERE s.randomized = '1'
), levels AS (
  SELECT 'place' AS level, folder_name, place_id AS id, day, device FROM kept
  UNION ALL SELECT 'network', folder_name, network_id, day, device FROM kept
  UNION ALL SELECT 'project', folder_name, folder_name, day, device FROM kept
), periods AS (
  SELECT *, 'week' AS period, date_trunc('week', day) AS first FROM levels
  UNION ALL SELECT *, 'month', date_trunc('month', day) FROM levels
)
SELECT level, folder_name, id, period, strftime(first, '%Y-%m-%d') AS start, count(DISTINCT device) AS n, count(DISTINCT day) AS days
FROM periods GROUP BY ALL
