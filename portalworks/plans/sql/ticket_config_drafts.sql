SELECT ticket_key, replace(replace(lower(summary), '/', '-'), ' ', '-') AS package_name,
    IF(form.geospatial = 'Yes', 'Map', 'Table') AS dataset_category, '@once' AS schedule, form.refresh_rate,
    trim(form.owner_email, E' \t\n\r\f' || chr(11)) AS owner_email, form.assignee.name AS job_owner, form.data_url,
    CASE WHEN dataset_category = 'Map' AND form.data_url <> '' THEN 'feature_service'
        WHEN dictionary IS NOT NULL THEN 'attachment' ELSE 'none' END AS resource_kind,
    CASE resource_kind WHEN 'feature_service' THEN '' WHEN 'none' THEN 'no_resources'
        ELSE 'no_format' || IF(form.data_url <> '', '', ',no_source') || IF(len(dictionary) = 0, ',no_attributes', '')
    END AS issues
FROM tickets
WHERE form IS NOT NULL AND summary IS NOT NULL
