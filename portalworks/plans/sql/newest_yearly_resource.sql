SELECT package, resource_no, resource.id AS resource_id, resource.name AS resource_name,
    TRY_CAST(regexp_replace(resource.name, '\D', '', 'g') AS BIGINT) AS name_number
FROM public_resources
WHERE lower(resource.format) = 'csv' AND len(regexp_extract_all(resource.name, '\d')) BETWEEN 1 AND 18
QUALIFY row_number() OVER (PARTITION BY package ORDER BY name_number DESC, resource_no) = 1
