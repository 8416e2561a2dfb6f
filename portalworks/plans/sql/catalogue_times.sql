-- Every text in the catalogue that is an ISO time, with its value.
WITH texts AS (
    SELECT last_refreshed AS stamp FROM packages
    UNION SELECT unnest(flatten([[entry.created, entry.last_modified] FOR entry IN resources])) FROM packages
)
SELECT stamp,
    try_strptime(translate(stamp, '/Tt', '-  '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS iso_time
FROM texts
WHERE regexp_full_match(stamp, '\d{4}[-/]\d\d?[-/]\d\d?([Tt ]\d\d?:\d\d?:\d\d?(\.\d{1,6})?)?') AND stamp NOT LIKE '0000%'
