-- People moving directly between two places per project day, at least half a person.
WITH v AS (SELECT folder_name, date, unique_id, visitor_number AS v FROM visitor_numbers WHERE hour IS NULL),
mv AS (SELECT e.folder_name, e.date, e.origin, e.destination,
              e.influence / CASE WHEN vd.v > 0 THEN 1.0 / (vd.v::DOUBLE * vd.v::DOUBLE) ELSE 1.0 END AS move_val
       FROM influence_edges e JOIN v vd
         ON vd.folder_name = e.folder_name AND vd.date = e.date AND vd.unique_id = e.destination),
tot AS (SELECT folder_name, date, origin, CASE WHEN sum(move_val) = 0 THEN 1.0 ELSE sum(move_val) END AS total
        FROM mv GROUP BY ALL),
pop AS (SELECT m.folder_name, m.date, m.origin, m.destination, vo.v::DOUBLE * m.move_val / t.total AS move_pop
        FROM mv m JOIN tot t USING (folder_name, date, origin)
        JOIN v vo ON vo.folder_name = m.folder_name AND vo.date = m.date AND vo.unique_id = m.origin)
SELECT * FROM pop WHERE move_pop >= 0.5
