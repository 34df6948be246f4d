-- Share of possible directed edges present and total weight per project day.
WITH p AS (
    SELECT folder_name, date, count(*) AS n FROM (
        SELECT folder_name, date, origin AS p FROM influence_edges
        UNION SELECT folder_name, date, destination FROM influence_edges) GROUP BY ALL
),
s AS (SELECT folder_name, date, sum(CAST(influence <> 0 AS BIGINT)) AS edges, sum(influence) AS weight
      FROM influence_edges GROUP BY ALL)
SELECT folder_name, date, CAST(n AS INTEGER) AS n, edges,
       CASE WHEN n >= 2 THEN edges::DOUBLE / (n * (n - 1)) END AS density, weight
FROM p JOIN s USING (folder_name, date)
