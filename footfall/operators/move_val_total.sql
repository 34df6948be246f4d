-- Sum of move values per origin and project day, a zero total replaced by one.
WITH mv AS (
    SELECT e.folder_name, e.date, e.origin,
           e.influence / CASE WHEN v.visitor_number > 0 THEN 1.0 / (v.visitor_number::DOUBLE * v.visitor_number::DOUBLE) ELSE 1.0 END AS move_val
    FROM influence_edges e JOIN visitor_numbers v
      ON v.hour IS NULL AND v.folder_name = e.folder_name AND v.date = e.date AND v.unique_id = e.destination
)
SELECT folder_name, date, origin, CASE WHEN sum(move_val) = 0 THEN 1.0 ELSE sum(move_val) END AS total
FROM mv GROUP BY ALL
