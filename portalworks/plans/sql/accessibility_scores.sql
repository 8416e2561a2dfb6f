SELECT package, resource_no, automated,
    CASE WHEN holds_files
            AND list_has_all(['CSV', 'XLSX', 'XLS', 'ZIP', ''], [trim(piece, ' ') FOR piece IN split(concat(formats), ',')])
        THEN 0
        ELSE (IF(len(tags) > 0, 1, 0.5) + CASE WHEN NOT automated THEN 0.5 WHEN holds_files THEN 0.8 ELSE 1 END) / 2
    END::DOUBLE AS accessibility,
    IF(rate = 'real-time', '', IF(automated, '', '~no_pipeline_found') || IF(len(tags) > 0, '', '~no_tags')
        || IF(holds_files, '~filestore_resource', '')) AS accessibility_code
FROM (
    SELECT *, EXISTS (FROM config_entries WHERE engine <> '' AND package_name = package AND entry.name = resource.name)
        AS automated
    FROM public_resources
)
