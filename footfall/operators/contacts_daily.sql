-- Daily pings, distinct devices and pings per device of each configured place.
SELECT place_id, date, count(adid) AS contacts, count(DISTINCT adid) AS uniq,
       CASE WHEN count(DISTINCT adid) = 0 THEN NULL
            ELSE count(adid)::DOUBLE / count(DISTINCT adid) END AS rate
FROM gps_contacts WHERE place_id IN (SELECT place_id FROM place_config)
GROUP BY place_id, date
