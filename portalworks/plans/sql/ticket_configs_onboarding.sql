WITH attributes AS (
    SELECT ticket_key, field_no AS attribute_no, field_id, source_name, target_name, field_type
    FROM dictionary_fields JOIN ticket_config_drafts USING (ticket_key) WHERE resource_kind = 'attachment'
    UNION ALL
    SELECT ticket_key, 1, 'geometry', NULL, NULL, 'text' FROM ticket_config_drafts WHERE resource_kind = 'feature_service'
)
SELECT ticket_key, coalesce(attribute_no, 0) AS attribute_no, package_name, summary AS title,
    trim(divisions[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS owner_division,
    CASE WHEN resource_kind != 'none' THEN summary END AS resource_name,
    CASE resource_kind WHEN 'feature_service' THEN 'geojson' WHEN 'attachment' THEN '' END AS format,
    CASE WHEN resource_kind != 'none' THEN data_url END AS url,
    CASE WHEN resource_kind = 'feature_service' THEN true END AS feature_service,
    field_id, source_name, target_name, field_type,
    concat_ws(',',
        CASE WHEN resource_kind = 'attachment' THEN 'bad_format' END,
        CASE WHEN coalesce(refresh_rate, '') NOT IN ('Daily', 'Weekly', 'Monthly', 'Quarterly', 'Semi-annually',
            'Annually', 'As available', 'Will not be Refreshed', 'Real-time') THEN 'bad_refresh_rate' END,
        CASE WHEN bool_or(attribute_no > 0 AND coalesce(field_type, '')
            NOT IN ('text', 'int', 'float', 'date', 'timestamp', 'json')) OVER ticket THEN 'bad_type' END,
        CASE WHEN job_owner IS NULL THEN 'missing_job_owner' END,
        CASE WHEN public_description IS NULL THEN 'missing_notes' END,
        CASE WHEN divisions[1] IS NULL THEN 'missing_owner_division' END,
        CASE WHEN owner_email IS NULL THEN 'missing_owner_email' END,
        CASE WHEN resource_kind = 'attachment' AND attribute_no IS NULL THEN 'no_attributes' END,
        CASE WHEN bool_or(field_type IN ('date', 'timestamp')) OVER ticket THEN 'no_date_format' END,
        CASE WHEN resource_kind = 'none' THEN 'no_resources' END) AS violations
FROM ticket_config_drafts
JOIN tickets USING (ticket_key)
JOIN ticket_public_fields USING (ticket_key)
LEFT JOIN attributes USING (ticket_key)
WINDOW ticket AS (PARTITION BY ticket_key)
