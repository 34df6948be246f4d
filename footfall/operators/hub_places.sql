-- Highest-scoring place per project day (ties: smallest id) with its daily visitors; all-zero days drop.
WITH ends AS (
    SELECT folder_name, date, origin AS unique_id, CAST(influence <> 0 AS INT) AS d FROM influence_edges
    UNION ALL
    SELECT folder_name, date, destination, CAST(influence <> 0 AS INT) FROM influence_edges
),
deg AS (SELECT folder_name, date, unique_id, sum(d) AS deg FROM ends GROUP BY ALL),
n AS (SELECT folder_name, date, count(*) AS n FROM deg GROUP BY ALL),
sc AS (SELECT d.folder_name, d.date, d.unique_id,
              CASE WHEN n.n = 1 THEN 1.0 ELSE round_even(d.deg::DOUBLE / (n.n - 1), 4) END AS score
       FROM deg d JOIN n USING (folder_name, date)),
r AS (SELECT *, row_number() OVER (PARTITION BY folder_name, date ORDER BY score DESC, unique_id) AS rk FROM sc)
SELECT r.folder_name, r.date, r.unique_id, r.score, v.visitor_number AS visitors
FROM r LEFT JOIN (SELECT * FROM visitor_numbers WHERE hour IS NULL) v
  ON v.folder_name = r.folder_name AND v.date = r.date AND v.unique_id = r.unique_id
WHERE r.rk = 1 AND r.score > 0
