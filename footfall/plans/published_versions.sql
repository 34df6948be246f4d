WITH kept AS (
  SELECT DISTINCT c.folder_name, c.user_id, c.place_id, s.unit_id, s.date, coalesce(s.device_id, '') AS device,
    epoch_us(s.loaded_at::TIMESTAMPTZ) AS loaded
  FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id AND s.rssi <= c.rssi_fx WHERE s.randomized = '1'
), runs AS (
  SELECT unnest(generate_series((SELECT min(date)::DATE FROM kept), (SELECT make_timestamp(max(loaded)) + INTERVAL 3 DAY FROM kept), INTERVAL 1 DAY)) AS run
), seen AS (
  SELECT r.run, k.* FROM kept k JOIN runs r ON k.date::DATE < r.run AND k.loaded <= epoch_us(r.run::TIMESTAMP)
), counts AS (SELECT run, date, unit_id, count(DISTINCT device) AS n FROM seen GROUP BY ALL
), places AS (SELECT DISTINCT run, date, unit_id, folder_name, user_id, place_id FROM seen
), days AS (
  SELECT run, date, count(*) AS count_rows, sum(n)::BIGINT AS devices,
    list(folder_name || '|' || user_id || '|' || place_id || '|' || unit_id || '|' || n ORDER BY folder_name, user_id, place_id, unit_id) AS shown
  FROM places JOIN counts USING (run, date, unit_id) GROUP BY ALL
), changed AS (
  SELECT * FROM days QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY date ORDER BY run)
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY run)::INT AS version, strftime(run, '%Y-%m-%d') AS run_date, count_rows, devices,
  run = max(run) OVER (PARTITION BY date) AS current
FROM changed
