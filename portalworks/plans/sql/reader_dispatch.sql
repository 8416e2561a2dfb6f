SELECT config_id, entry_no AS resource_no, entry.name AS resource_name,
    CASE WHEN entry.url IS NULL OR entry.format IS NULL THEN 'invalid'
        WHEN entry.custom_reader IS NOT NULL THEN 'custom'
        WHEN entry.feature_service THEN 'feature_service'
        WHEN entry.multi THEN 'multi'
        WHEN lower(entry.format) IN ('csv', 'json', 'geojson') THEN lower(entry.format)
        WHEN lower(entry.format) IN ('xls', 'xlsx') THEN 'workbook'
        ELSE 'invalid' END AS reader
FROM config_entries
WHERE engine = 'declared'
