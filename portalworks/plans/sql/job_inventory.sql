SELECT package, resource_no, resource.name AS resource_name, config_id, engine, schedule, job_owner,
    entry.url AS source_data,
    config_id IS NOT NULL AND EXISTS (FROM job_configs WHERE engine = 'spatial' AND package_name = package) AS spatial_job,
    resource.datastore_active, listed.refresh_rate, listed.owner_division, changed AS resource_last_modified
FROM public_resources AS listed
LEFT JOIN config_entries ON package_name = package AND entry.name = resource.name
WHERE config_id IS NOT NULL OR lower(resource.is_cache_file) IS DISTINCT FROM 'true'
