-- People leaving each origin (before the half-person cut) against its visitors.
WITH v AS (SELECT folder_name, date, unique_id, visitor_number AS v FROM visitor_numbers WHERE hour IS NULL),
mv AS (SELECT e.folder_name, e.date, e.origin, e.destination,
              e.influence / CASE WHEN vd.v > 0 THEN 1.0 / (vd.v::DOUBLE * vd.v::DOUBLE) ELSE 1.0 END AS move_val
       FROM influence_edges e JOIN v vd
         ON vd.folder_name = e.folder_name AND vd.date = e.date AND vd.unique_id = e.destination),
raw AS (SELECT folder_name, date, origin, sum(move_val) AS raw_total FROM mv GROUP BY ALL),
pop AS (SELECT m.folder_name, m.date, m.origin, vo.v AS visitors,
               vo.v::DOUBLE * m.move_val / CASE WHEN r.raw_total = 0 THEN 1.0 ELSE r.raw_total END AS move_pop
        FROM mv m JOIN raw r USING (folder_name, date, origin)
        JOIN v vo ON vo.folder_name = m.folder_name AND vo.date = m.date AND vo.unique_id = m.origin)
SELECT p.folder_name, p.date, p.origin, CAST(any_value(p.visitors) AS INTEGER) AS visitors, sum(p.move_pop) AS moved,
       abs(sum(p.move_pop) - any_value(p.visitors)) <= 1e-6 * greatest(1.0, any_value(p.visitors)) OR any_value(r.raw_total) = 0 AS ok
FROM pop p JOIN raw r USING (folder_name, date, origin) GROUP BY p.folder_name, p.date, p.origin
