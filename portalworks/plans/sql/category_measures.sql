SELECT page_id, measure_no, measure.id AS measure_id, measure.m AS measure_name,
    coalesce(len(measure.vs), 0)::INT AS point_count
FROM dashboard_measures
WHERE len(measure.c) = 1 AND lower(measure.c[1]) = 'streets &amp; transit'
