-- The result when the fetches arrive in order or all at once.
SELECT unique_id, key_text, record_id, fetched_on, visit.status
FROM food_findings
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY fetched_on, record_id, visit_no, infraction_no) = 1
