-- Processing day per run at 2026-05-20 16:30:00 UTC: the local (UTC+9) date minus 1 day (beacon) or 8 (GPS).
SELECT run_id, analysis,
       CAST(CAST(TIMESTAMP '2026-05-20 16:30:00' + INTERVAL 9 HOUR AS DATE)
            - CASE analysis WHEN 'BEACON' THEN 1 WHEN 'GPS_DATA' THEN 8 END AS DATE) AS run_date
FROM run_settings
