-- People per 2-, 3- and 4-stop path: V(origin) * move_val / total, at least half a person.
WITH e AS (SELECT * FROM influence_edges),
nz AS (SELECT * FROM e WHERE influence <> 0),
v AS (SELECT folder_name, date, unique_id, visitor_number AS v FROM visitor_numbers WHERE hour IS NULL),
p2 AS (SELECT folder_name, date, 2 AS stops, origin, NULL::VARCHAR AS via_1, NULL::VARCHAR AS via_2, destination,
              influence AS w FROM e),
p3 AS (SELECT a.folder_name, a.date, 3 AS stops, a.origin, a.destination AS via_1, NULL::VARCHAR AS via_2,
              b.destination, a.influence * b.influence AS w
       FROM nz a JOIN nz b ON a.folder_name = b.folder_name AND a.date = b.date AND a.destination = b.origin),
p4 AS (SELECT p.folder_name, p.date, 4 AS stops, p.origin, p.via_1, p.destination AS via_2, c.destination,
              p.w * c.influence AS w
       FROM p3 p JOIN nz c ON p.folder_name = c.folder_name AND p.date = c.date AND p.destination = c.origin),
paths AS (SELECT * FROM p2 UNION ALL SELECT * FROM p3 UNION ALL SELECT * FROM p4),
mv AS (SELECT p.*, p.w / CASE WHEN vd.v > 0 THEN 1.0 / (vd.v::DOUBLE * vd.v::DOUBLE) ELSE 1.0 END AS move_val
       FROM paths p JOIN v vd ON vd.folder_name = p.folder_name AND vd.date = p.date AND vd.unique_id = p.destination),
tot AS (SELECT folder_name, date, stops, origin,
               CASE WHEN sum(move_val) = 0 THEN 1.0 ELSE sum(move_val) END AS total FROM mv GROUP BY ALL),
pop AS (SELECT m.folder_name, m.date, m.stops, m.origin, m.via_1, m.via_2, m.destination,
               vo.v::DOUBLE * m.move_val / t.total AS move_pop
        FROM mv m JOIN tot t USING (folder_name, date, stops, origin)
        JOIN v vo ON vo.folder_name = m.folder_name AND vo.date = m.date AND vo.unique_id = m.origin)
SELECT * FROM pop WHERE move_pop >= 0.5
