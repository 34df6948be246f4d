WITH kept AS (SELECT DISTINCT c.folder_name, c.place_id, s.device_id, s.datetime::TIMESTAMP AS t, s.date FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id AND s.rssi <= c.rssi_fx WHERE s.randomized = '1'), marked AS (
  SELECT *, t - lag(t) OVER w > INTERVAL 30 MINUTE AS again FROM (SELECT DISTINCT folder_name, place_id, device_id, t FROM kept WHERE device_id IS NOT NULL) WINDOW w AS (PARTITION BY folder_name, place_id, device_id ORDER BY t)
), numbered AS (
  SELECT *, count(*) FILTER (again) OVER (PARTITION BY folder_name, place_id, device_id ORDER BY t) AS stay FROM marked
), stays AS (
  SELECT folder_name, place_id, device_id, min(t) AS a, max(t) AS b FROM numbered GROUP BY folder_name, place_id, device_id, stay
), days AS (
  SELECT *, unnest(generate_series(a::DATE, b::DATE, INTERVAL 1 DAY)) AS day FROM stays
), clipped AS (
  SELECT folder_name, place_id, day, greatest(a, day) AS a, least(b, day + INTERVAL 86399 SECOND) AS b FROM days
), present AS (  -- the number present is largest in a second in which some stay begins
  SELECT x.folder_name, x.place_id, x.day, x.a AS t, count(*) AS n
  FROM (SELECT DISTINCT folder_name, place_id, day, a FROM clipped) x
  JOIN clipped y ON x.folder_name = y.folder_name AND x.place_id = y.place_id AND x.day = y.day AND x.a BETWEEN y.a AND y.b
  GROUP BY ALL
)
SELECT folder_name, place_id, strftime(day, '%Y-%m-%d') AS date, max(n) AS peak,
       strftime(arg_min(t, (-n, t)), '%Y-%m-%d %H:%M:%S') AS peak_at
FROM present GROUP BY folder_name, place_id, day
