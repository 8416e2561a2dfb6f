SELECT md5(service.service_name || '_' || visit.inspection_date || IF(detail_no > 0, '_' || detail.deficiency, ''))
        AS unique_id,
    fetched_on, nullif(est_name, '') AS est_name, nullif(address, '') AS address,
    nullif(service.service_name, '') AS service_name, nullif(service.service_type, '') AS service_type,
    nullif(visit.status, '') AS status, day AS inspection_date, nullif(visit.observation, '') AS observation,
    nullif(infraction.category, '') AS category, nullif(detail.deficiency, '') AS deficiency,
    nullif(detail.severity, '') AS severity, nullif(detail.action, '') AS action, longitude, latitude,
    '{"type":"Point","coordinates":[' || longitude || ',' || latitude || ']}' AS geometry
FROM service_details
LEFT JOIN calendar_days ON text = visit.inspection_date
WHERE program = 'pool' AND visit_no > 0 AND (infraction_no = 0 OR detail_no > 0) AND unique_id IS NOT NULL
    AND (visit.inspection_date = '' OR day IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY unique_id ORDER BY fetched_on DESC, record_id, service_no, visit_no, infraction_no, detail_no) = 1
