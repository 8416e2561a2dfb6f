SELECT package, resource_no, resource.id AS resource_id, is_stale AS stale, row_count AS exported_rows
FROM public_resources
WHERE is_stored
QUALIFY bool_or(is_stale) OVER (PARTITION BY package)
