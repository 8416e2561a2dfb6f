SELECT unique_id, fetched_on, nullif(est_id, '') AS est_id, nullif(est_name, '') AS est_name,
    nullif(concat_ws(' ', nullif(address, ''), nullif(unit, ''), nullif(postal, '')), '') AS full_address,
    nullif(visit.status, '') AS status, inspected.day AS inspection_date, nullif(infraction.type_desc, '') AS type_desc,
    decided.day AS outcome_date, nullif(infraction.prosecutions[-1].outcome, '') AS outcome,
    infraction.prosecutions[-1].fine AS fine, latitude, longitude
FROM food_findings
LEFT JOIN calendar_days AS inspected ON inspected.text = visit.inspection_date
LEFT JOIN calendar_days AS decided ON decided.text = infraction.prosecutions[-1].outcome_date
WHERE visit.inspection_date = '' OR inspected.day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY fetched_on DESC, record_id, visit_no, infraction_no) = 1
