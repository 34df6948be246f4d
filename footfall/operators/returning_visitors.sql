WITH pings AS (
  SELECT DISTINCT c.folder_name, g.adid, strftime(date_trunc('week', g.date::DATE), '%Y-%m-%d') AS week
  FROM gps_contacts g JOIN place_config c ON g.place_id = c.place_id
  WHERE g.adid <> '00000000-0000-0000-0000-000000000000'
), cohorts AS (
  SELECT folder_name, adid, min(week) AS first_week FROM pings GROUP BY ALL
), sizes AS (
  SELECT folder_name, first_week, count(*) AS phones FROM cohorts GROUP BY ALL
)
SELECT folder_name, first_week, week, count(*) AS devices, count(*) / phones AS share
FROM pings JOIN cohorts USING (folder_name, adid) JOIN sizes USING (folder_name, first_week)
GROUP BY folder_name, first_week, week, phones
