SELECT package, resource_no, field_no, field_id, row_count, count(nullif(record[field_id], '')) AS filled_count,
    count(DISTINCT nullif(record[field_id], '')) AS distinct_count,
    distinct_count <= 1 AND field_id IS DISTINCT FROM 'geometry' AS is_constant
FROM (
    SELECT package, resource_no, resource.id AS resource_id, row_count,
        unnest(resource.fields).id AS field_id, generate_subscripts(resource.fields, 1)::INT AS field_no
    FROM public_resources
    WHERE is_stored
)
LEFT JOIN store_records USING (resource_id)
GROUP BY package, resource_no, field_no, field_id, row_count
