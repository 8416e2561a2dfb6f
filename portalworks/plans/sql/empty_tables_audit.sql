SELECT row_number() OVER (ORDER BY title NULLS LAST, package, resource_no) AS position,
    package, title, resource_no, resource.id AS resource_id, resource.name AS resource_name
FROM public_resources
WHERE resource.url_type = 'datastore' AND row_count = 0
