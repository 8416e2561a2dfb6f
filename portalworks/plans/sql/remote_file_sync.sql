WITH uploads AS (
    SELECT config_id, entry_no, package_name, modified_at, size_bytes,
        coalesce([resource FOR resource IN resources IF resource.name = entry.name], []) AS namesakes
    FROM config_entries
    JOIN public_packages ON package = package_name
    LEFT JOIN landed_files ON path = entry.url
    WHERE engine = 'upload'
)
SELECT config_id, entry_no, package_name,
    CASE WHEN len(namesakes) > 1 THEN 'ambiguous' WHEN modified_at IS NULL THEN 'no_file'
        WHEN len(namesakes) = 0 THEN 'create' WHEN modified_at = iso_time THEN 'skip' ELSE 'patch' END AS action,
    IF(len(namesakes) = 1, namesakes[1].id, NULL) AS resource_id,
    IF(action IN ('create', 'patch'), round_even(size_bytes * 10 / 1048576, 0) / 10, NULL) AS size_mb
FROM uploads
LEFT JOIN catalogue_times ON stamp = coalesce(nullif(namesakes[1].last_modified, ''), namesakes[1].created)
