-- The 10 four-stop paths with most people per project day.
WITH nz AS (SELECT * FROM influence_edges WHERE influence <> 0),
v AS (SELECT folder_name, date, unique_id, visitor_number AS v FROM visitor_numbers WHERE hour IS NULL),
p4 AS (SELECT a.folder_name, a.date, a.origin, a.destination AS via_1, b.destination AS via_2, c.destination,
              a.influence * b.influence * c.influence AS w
       FROM nz a JOIN nz b ON a.folder_name = b.folder_name AND a.date = b.date AND a.destination = b.origin
       JOIN nz c ON b.folder_name = c.folder_name AND b.date = c.date AND b.destination = c.origin),
mv AS (SELECT p.*, p.w / CASE WHEN vd.v > 0 THEN 1.0 / (vd.v::DOUBLE * vd.v::DOUBLE) ELSE 1.0 END AS move_val
       FROM p4 p JOIN v vd ON vd.folder_name = p.folder_name AND vd.date = p.date AND vd.unique_id = p.destination),
tot AS (SELECT folder_name, date, origin, CASE WHEN sum(move_val) = 0 THEN 1.0 ELSE sum(move_val) END AS total
        FROM mv GROUP BY ALL),
pop AS (SELECT m.folder_name, m.date, m.origin, m.via_1, m.via_2, m.destination, vo.v::DOUBLE * m.move_val / t.total AS move_pop
        FROM mv m JOIN tot t USING (folder_name, date, origin)
        JOIN v vo ON vo.folder_name = m.folder_name AND vo.date = m.date AND vo.unique_id = m.origin
        WHERE vo.v::DOUBLE * m.move_val / t.total >= 0.5),
r AS (SELECT *, row_number() OVER (PARTITION BY folder_name, date
                                   ORDER BY move_pop DESC, origin, via_1, via_2, destination) AS rank FROM pop)
SELECT folder_name, date, CAST(rank AS INTEGER) AS rank, origin, via_1, via_2, destination, move_pop FROM r WHERE rank <= 10
