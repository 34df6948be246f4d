-- Daily and hourly GPS visitor estimates per counted place and distinct config row of it:
-- x = 1.568274*uniq - 14.463771*avg*(apothem/180)^2, truncated toward zero; uniq where that is not above 0.
WITH config AS (
    SELECT DISTINCT user_id, place_id, network_id, apothem FROM place_config
), pings AS (
    SELECT g.place_id, g.date, CAST(CAST(substr(g.datetime, 12, 2) AS INTEGER) AS VARCHAR) AS hour, g.adid
    FROM gps_contacts g JOIN config c ON g.place_id = c.place_id
    WHERE g.usr IN (SELECT user_id FROM config)
), counts AS (
    SELECT place_id, date, CAST(NULL AS VARCHAR) AS hour, count(adid) AS contacts, count(DISTINCT adid) AS uniq
    FROM pings GROUP BY place_id, date
    UNION ALL
    SELECT place_id, date, hour, count(adid), count(DISTINCT adid) FROM pings GROUP BY place_id, date, hour
), estimates AS (
    SELECT c.user_id, k.place_id, c.network_id, k.date, k.hour, k.uniq,
           trunc(CAST(1.568274 AS DOUBLE) * k.uniq
             + CAST(-14.463771 AS DOUBLE) * (CAST(k.contacts AS DOUBLE) / nullif(CAST(k.uniq AS DOUBLE), 0))
               * pow(c.apothem / CAST(180.0 AS DOUBLE), 2)) AS x
    FROM counts k JOIN config c ON k.place_id = c.place_id
)
SELECT user_id, place_id, network_id, date, hour, CAST(CASE WHEN x > 0 THEN x ELSE uniq END AS INTEGER) AS visitor_number
FROM estimates
