SELECT record_id, fetched_on, nullif(est_id, '') AS est_id, nullif(est_name, '') AS est_name,
    nullif(address, '') AS address, nullif(service.service_type, '') AS service_type, nullif(visit.status, '') AS status,
    inspected.day AS inspection_date, nullif(visit.observation, '') AS observation,
    nullif(infraction.category, '') AS category, nullif(detail.deficiency, '') AS deficiency,
    nullif(detail.severity, '') AS severity, nullif(detail.action, '') AS action, decided.day AS outcome_date,
    nullif(detail.outcome, '') AS outcome, detail.fine, longitude, latitude,
    '{"type":"Point","coordinates":[' || longitude || ',' || latitude || ']}' AS geometry
FROM service_details
LEFT JOIN calendar_days AS inspected ON inspected.text = visit.inspection_date
LEFT JOIN calendar_days AS decided ON decided.text = detail.outcome_date
WHERE program = 'personal'
    AND (coalesce(visit.inspection_date, '') = '' OR inspected.day IS NOT NULL)
    AND (coalesce(detail.outcome_date, '') = '' OR decided.day IS NOT NULL)
