-- Edges that exist.
SELECT date, folder_name, origin, destination, influence FROM influence_edges WHERE influence <> 0
