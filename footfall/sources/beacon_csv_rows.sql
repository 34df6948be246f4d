-- Good raw sensor lines of randomised MACs as beacon log rows (epoch seconds shown at UTC+9).
WITH l AS (
    SELECT *, TRY_CAST(trim(rssi) AS DOUBLE) AS r,
           regexp_matches(trim(timestamp), '^-?[0-9]+$') AS ts_ok
    FROM beacon_csv_rows
)
SELECT regexp_extract(file_name, '^([^_]*)_', 1) AS unit_id,
       strftime(strptime(regexp_extract(file_name, '_([0-9]{8})', 1), '%Y%m%d'), '%Y-%m-%d') AS file_date,
       strftime(make_timestamp(CAST(trim(timestamp) AS BIGINT) * 1000000) + INTERVAL 9 HOUR, '%Y-%m-%d') AS date,
       strftime(make_timestamp(CAST(trim(timestamp) AS BIGINT) * 1000000) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S') AS datetime,
       mac AS device_id, r AS rssi, '1' AS randomized
FROM l
WHERE random <> 'random' AND ts_ok AND r IS NOT NULL AND NOT isnan(r) AND random = '1'
