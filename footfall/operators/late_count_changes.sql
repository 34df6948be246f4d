WITH kept AS (
  SELECT DISTINCT c.folder_name, s.unit_id, s.date, coalesce(s.device_id, '') AS device,
    epoch_us(s.loaded_at::TIMESTAMPTZ) <= epoch_us((s.date::DATE + 1)::TIMESTAMP) AS in_time
  FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id AND s.rssi <= c.rssi_fx WHERE s.randomized = '1'
), counts AS (
  SELECT unit_id, date, count(DISTINCT device) FILTER (in_time) AS early, count(DISTINCT device) AS n_final
  FROM kept GROUP BY ALL
), projects AS (
  SELECT folder_name, unit_id, date, bool_or(in_time) AS counted FROM kept GROUP BY ALL
)
SELECT folder_name, unit_id, date, CASE WHEN counted THEN early ELSE 0 END AS n_first, n_final
FROM counts JOIN projects USING (unit_id, date)
WHERE NOT counted OR early <> n_final
