-- Distinct project and area pairs with the number of distinct units in each.
SELECT folder_name, area, count(DISTINCT unit_id) AS units FROM area_config GROUP BY folder_name, area
