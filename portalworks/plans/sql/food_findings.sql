-- Each food infraction and each inspection without any, with its key and its place in the fetch.
SELECT *, md5(key_text) AS unique_id
FROM (
    SELECT *, est_id || '_' || visit.inspection_date
        || IF(len(visit.infractions) > 0, '_' || infraction.type_desc, '') AS key_text
    FROM (
        SELECT *, unnest(listed) AS infraction, generate_subscripts(listed, 1) AS infraction_no
        FROM (
            SELECT *, IF(len(visit.infractions) > 0, visit.infractions, [NULL]) AS listed
            FROM (
                SELECT * EXCLUDE (inspections, services),
                    unnest(inspections) AS visit, generate_subscripts(inspections, 1) AS visit_no
                FROM establishments
                WHERE program = 'food'
            )
        )
    )
)
WHERE key_text IS NOT NULL
