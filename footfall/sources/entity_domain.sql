-- Each project's distinct configured units, ranked in ascending binary text order, with their count K.
SELECT folder_name, unique_id,
       CAST(row_number() OVER (PARTITION BY folder_name ORDER BY unique_id) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY folder_name) AS INTEGER) AS k
FROM (SELECT DISTINCT folder_name, unit_id AS unique_id FROM unit_config)
