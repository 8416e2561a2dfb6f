SELECT row_id, 'accepted' AS destination, NULL::VARCHAR AS bad_columns, units, roof_area, applied
FROM typed_permits
WHERE len(bad) = 0
UNION ALL
SELECT row_id, 'quarantined', array_to_string([cell.column_name FOR cell IN bad], ','), NULL, NULL, NULL
FROM typed_permits
WHERE len(bad) > 0
