-- Randomised-MAC sightings of configured units passing the unit's signal cut-off, one row per config match.
SELECT c.folder_name, c.user_id, c.place_id, c.network_id, s.unit_id, s.date, s.datetime, s.device_id, s.rssi
FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
