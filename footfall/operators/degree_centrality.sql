-- In- plus out-degree of non-zero edges over n - 1 per project day, half-even to 4 places; one node scores 1.
WITH ends AS (
    SELECT folder_name, date, origin AS unique_id, CAST(influence <> 0 AS INT) AS d FROM influence_edges
    UNION ALL
    SELECT folder_name, date, destination, CAST(influence <> 0 AS INT) FROM influence_edges
),
deg AS (SELECT folder_name, date, unique_id, sum(d) AS deg FROM ends GROUP BY ALL),
n AS (SELECT folder_name, date, count(*) AS n FROM deg GROUP BY ALL)
SELECT d.folder_name, d.date, d.unique_id,
       CASE WHEN n.n = 1 THEN 1.0 ELSE round_even(d.deg::DOUBLE / (n.n - 1), 4) END AS score
FROM deg d JOIN n USING (folder_name, date)
