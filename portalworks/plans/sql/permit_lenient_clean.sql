SELECT row_id, units, roof_area, applied, issued, edited, latitude, longitude, len(bad)::INT AS bad_values
FROM typed_permits
