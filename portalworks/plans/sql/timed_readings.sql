-- The readings whose time is real, with NaN as null.
SELECT * FROM (
    SELECT * REPLACE (
        try_strptime(translate(read_at, '/t', '-T'), '%Y-%m-%dT%H:%M:%S') AS read_at,
        IF(isnan(value), NULL, value) AS value)
    FROM gauge_readings
    WHERE regexp_full_match(read_at, '\d{4}[-/]\d\d?[-/]\d\d?[Tt]\d\d?:\d\d?:\d\d?') AND read_at NOT LIKE '0000%'
)
WHERE read_at IS NOT NULL
