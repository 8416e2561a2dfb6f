-- Each resource of a job configuration.
SELECT * EXCLUDE (resources), unnest(resources) AS entry, generate_subscripts(resources, 1)::INT AS entry_no
FROM job_configs
