WITH kept AS (
    SELECT *, coalesce(len(infraction.prosecutions), 0) AS cases
    FROM food_findings
    QUALIFY row_number() OVER (PARTITION BY fetched_on, unique_id ORDER BY record_id, visit_no, infraction_no) = 1
)
SELECT fetched_on, unique_id, n::INT AS prosecution_no, record_id, est_id, visit.status, visit.inspection_date,
    infraction.type_desc, infraction.prosecutions[n].outcome_date AS outcome_date,
    infraction.prosecutions[n].outcome AS outcome, infraction.prosecutions[n].fine AS fine
FROM (SELECT *, unnest(generate_series(least(cases, 1), cases)) AS n FROM kept)
