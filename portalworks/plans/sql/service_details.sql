-- The service trees flattened; a number is 0 on the level where a branch ends early.
WITH with_services AS (
    SELECT * EXCLUDE (inspections, services), unnest(services) AS service, generate_subscripts(services, 1) AS service_no
    FROM establishments
), with_visits AS (
    SELECT *, service.inspections[visit_no] AS visit
    FROM (SELECT *, unnest(IF(len(service.inspections) > 0, generate_series(1, len(service.inspections)), [0])) AS visit_no
        FROM with_services)
), with_infractions AS (
    SELECT *, visit.infractions[infraction_no] AS infraction
    FROM (SELECT *, unnest(IF(len(visit.infractions) > 0, generate_series(1, len(visit.infractions)), [0])) AS infraction_no
        FROM with_visits)
)
SELECT *, infraction.details[detail_no] AS detail
FROM (SELECT *, unnest(IF(len(infraction.details) > 0, generate_series(1, len(infraction.details)), [0])) AS detail_no
    FROM with_infractions)
