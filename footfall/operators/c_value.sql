-- C-value of every visitor row.
SELECT folder_name, unique_id, date, hour, visitor_number,
       CASE WHEN visitor_number > 0 THEN 1.0 / (visitor_number::DOUBLE * visitor_number::DOUBLE) ELSE 1.0 END AS c
FROM visitor_numbers
