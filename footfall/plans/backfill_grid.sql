-- Every distinct project and area for each of the 40 days before 2026-06-01.
SELECT DISTINCT a.folder_name, a.area, CAST(d.day AS DATE) AS date
FROM area_config a,
     (SELECT unnest(generate_series(DATE '2026-06-01' - INTERVAL 40 DAY, DATE '2026-06-01' - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day) d
