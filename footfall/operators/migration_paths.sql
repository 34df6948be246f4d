-- Three- and four-stop chains of non-zero edges within a project day, with the product of their influences.
WITH e AS (SELECT * FROM influence_edges WHERE influence <> 0),
p3 AS (
    SELECT a.folder_name, a.date, 3 AS stops, a.origin, a.destination AS via_1, NULL::VARCHAR AS via_2,
           b.destination, a.influence * b.influence AS product
    FROM e a JOIN e b ON a.folder_name = b.folder_name AND a.date = b.date AND a.destination = b.origin
),
p4 AS (
    SELECT p.folder_name, p.date, 4 AS stops, p.origin, p.via_1, p.destination AS via_2, c.destination,
           p.product * c.influence AS product
    FROM p3 p JOIN e c ON p.folder_name = c.folder_name AND p.date = c.date AND p.destination = c.origin
)
SELECT * FROM p3 UNION ALL SELECT * FROM p4
