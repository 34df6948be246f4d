-- The beacon log without exact repeats (DISTINCT treats NULLs as equal).
SELECT DISTINCT date, datetime, unit_id, device_id, rssi, randomized, loaded_at FROM sightings
