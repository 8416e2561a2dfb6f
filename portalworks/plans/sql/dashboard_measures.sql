-- Each measure on each page.
SELECT page_id, generate_subscripts(measures, 1)::INT AS measure_no, unnest(measures) AS measure FROM dashboards
