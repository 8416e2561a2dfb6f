SELECT * FROM (
    SELECT config_id, 0 AS resource_no, unnest([
        IF(package_name IS NULL, 'missing_package_name', NULL),
        IF(schedule IS NULL, 'missing_schedule', NULL),
        IF(job_owner IS NULL, 'missing_job_owner', NULL),
        IF(title IS NULL, 'missing_title', NULL),
        IF(owner_division IS NULL, 'missing_owner_division', NULL),
        IF(owner_email IS NULL, 'missing_owner_email', NULL),
        IF(notes IS NULL, 'missing_notes', NULL),
        IF(dataset_category IN ('Map', 'Table'), NULL, 'bad_category'),
        IF(refresh_rate IN ('Daily', 'Weekly', 'Monthly', 'Quarterly', 'Semi-annually', 'Annually', 'As available',
            'Will not be Refreshed', 'Real-time'), NULL, 'bad_refresh_rate'),
        IF(len([1 FOR topic IN topics IF concat(topic) NOT IN ('City government', 'Locations and mapping',
            'Community services', 'Transportation', 'Public safety', 'Health', 'Finance', 'Culture and tourism',
            'Environment', 'Business', 'Parks and recreation', 'Permits and licenses', 'Water', 'Garbage and recycling',
            'Development and infrastructure')]) > 0, 'bad_topic', NULL),
        IF(len([1 FOR issue IN civic_issues IF concat(issue) NOT IN ('Climate change', 'Fiscal responsibility',
            'Mobility', 'Affordable housing', 'Poverty reduction')]) > 0, 'bad_civic_issue', NULL),
        IF(len(resources) > 0, NULL, 'no_resources')]) AS rule
    FROM job_configs
    WHERE engine = 'declared'
    UNION ALL
    SELECT config_id, entry_no, unnest([
        IF(entry.format IN ('csv', 'xlsx', 'json', 'geojson'), NULL, 'bad_format'),
        IF(len(entry.attributes) > 0, NULL, 'no_attributes'),
        IF(len([1 FOR it IN entry.attributes
            IF concat(it.type) NOT IN ('text', 'int', 'float', 'date', 'timestamp', 'json')]) > 0, 'bad_type', NULL),
        IF(len([1 FOR it IN entry.attributes IF it.type IN ('date', 'timestamp') AND it.format IS NULL]) > 0,
            'no_date_format', NULL)])
    FROM config_entries
    WHERE engine = 'declared'
)
WHERE rule IS NOT NULL
