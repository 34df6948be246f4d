-- Distinct units and places of area '1F' of project 'airport_t2'.
SELECT DISTINCT unit_id, place_id FROM area_config WHERE folder_name = 'airport_t2' AND area = '1F'
