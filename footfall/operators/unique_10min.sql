-- Distinct devices per configured unit, day and 10-minute bucket over the whole log.
WITH kept AS (
    SELECT DISTINCT s.unit_id, s.date,
           strftime(time_bucket(INTERVAL '10 minutes', CAST(s.datetime AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S') AS bucket,
           s.device_id
    FROM sightings s JOIN unit_config c ON s.unit_id = c.unit_id
    WHERE s.randomized = '1' AND s.rssi <= c.rssi_fx
)
SELECT unit_id, date, bucket, count(*) AS n FROM kept GROUP BY ALL
