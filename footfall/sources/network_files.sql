WITH edges AS (
  SELECT 'daily' AS t_unit, folder_name, date AS "at", origin, destination, influence FROM influence_edges
  UNION ALL SELECT 'hourly', folder_name, datetime, origin, destination, influence FROM influence_hourly
), ends AS (
  SELECT t_unit, folder_name, "at", origin AS id, (influence <> 0)::INT AS d FROM edges
  UNION ALL SELECT t_unit, folder_name, "at", destination, (influence <> 0)::INT FROM edges
), degrees AS (
  SELECT t_unit, folder_name, "at", id, sum(d) AS degree, count(*) OVER (PARTITION BY t_unit, folder_name, "at") AS n FROM ends GROUP BY t_unit, folder_name, "at", id
)
SELECT t_unit, folder_name, "at", 'edge' AS kind, origin, destination, influence AS value FROM edges
UNION ALL
SELECT t_unit, folder_name, "at", 'centrality', id, id, CASE WHEN n = 1 THEN 1.0 ELSE round_even(degree::DOUBLE / (n - 1), 4) END FROM degrees
