SELECT row_id, cell.column_name, extract_date, cell.declared_type, cell.raw_value
FROM (SELECT row_id, extract_date, unnest(bad) AS cell FROM typed_permits)
