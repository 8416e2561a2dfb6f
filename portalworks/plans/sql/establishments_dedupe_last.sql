SELECT program, est_id, record_id, fetched_on, est_name, address,
    (coalesce(len(inspections), 0) + coalesce(len(services), 0))::INT AS child_count,
    count(*) OVER (PARTITION BY program, est_id) AS listings
FROM establishments
WHERE est_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY program, est_id ORDER BY fetched_on DESC, record_id DESC) = 1
