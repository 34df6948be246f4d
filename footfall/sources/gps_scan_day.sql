-- GPS pings of 2026-05-10 whose customer and place are configured; repeated rows kept.
SELECT date, datetime, adid, place_id, usr, place FROM gps_contacts
WHERE date = '2026-05-10'
  AND usr IN (SELECT user_id FROM place_config)
  AND place IN (SELECT place_id FROM place_config)
