SELECT row_id, extract_date, permit_num, revision_num, permit_type, address, status, description, units, roof_area,
    applied, issued, completed, edited, latitude, longitude,
    '{"type":"Point","coordinates":[' || longitude || ',' || latitude || ']}' AS geometry
FROM typed_permits
WHERE len(bad) = 0
