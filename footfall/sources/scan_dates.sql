-- Log rows of every date present with the columns the jobs use; repeated rows kept.
SELECT date, datetime, unit_id, device_id, rssi, randomized FROM sightings
