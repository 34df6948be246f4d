-- Daily 4-stop path weights spread over the hourly visitors of the destination and origin; no guard, no cut.
WITH nz AS (SELECT * FROM influence_edges WHERE influence <> 0),
vh AS (SELECT folder_name, date, hour, unique_id, visitor_number AS v FROM visitor_numbers WHERE hour IS NOT NULL),
p4 AS (SELECT a.folder_name, a.date, a.origin, a.destination AS via_1, b.destination AS via_2, c.destination,
              a.influence * b.influence * c.influence AS w
       FROM nz a JOIN nz b ON a.folder_name = b.folder_name AND a.date = b.date AND a.destination = b.origin
       JOIN nz c ON b.folder_name = c.folder_name AND b.date = c.date AND b.destination = c.origin),
mv AS (SELECT p.*, vd.hour, p.w / CASE WHEN vd.v > 0 THEN 1.0 / (vd.v::DOUBLE * vd.v::DOUBLE) ELSE 1.0 END AS move_val
       FROM p4 p JOIN vh vd ON vd.folder_name = p.folder_name AND vd.date = p.date AND vd.unique_id = p.destination),
tot AS (SELECT folder_name, date, hour, origin, sum(move_val) AS total FROM mv GROUP BY ALL)
SELECT m.folder_name, m.date, m.hour, m.origin, m.via_1, m.via_2, m.destination,
       CASE WHEN t.total = 0 THEN NULL ELSE vo.v::DOUBLE * m.move_val / t.total END AS move_pop
FROM mv m JOIN tot t USING (folder_name, date, hour, origin)
JOIN vh vo ON vo.folder_name = m.folder_name AND vo.date = m.date AND vo.hour = m.hour AND vo.unique_id = m.origin
