-- One task row per scheduled run and day from start_date to end_date, with normalised group mode and model.
SELECT r.run_id, r.folder_name, r.analysis, CAST(d.day AS DATE) AS date,
       lower(trim(r.group_mode)) IN ('true', 't') AS group_mode, upper(r.model) AS model,
       CAST(r.interval_min AS INTEGER) AS interval_min, CAST(r.depth AS INTEGER) AS depth
FROM run_settings r,
     LATERAL (SELECT unnest(generate_series(CAST(r.start_date AS DATE), CAST(r.end_date AS DATE), INTERVAL 1 DAY)) AS day) d
