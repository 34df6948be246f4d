-- Log rows that cannot be used, with the first failing check.
SELECT date, datetime, unit_id, device_id, rssi, randomized,
       CASE WHEN unit_id NOT IN (SELECT unit_id FROM unit_config) THEN 'unknown_unit'
            WHEN randomized IS NULL THEN 'null_randomized'
            ELSE 'null_rssi' END AS reason
FROM sightings
WHERE unit_id NOT IN (SELECT unit_id FROM unit_config) OR randomized IS NULL OR rssi IS NULL
