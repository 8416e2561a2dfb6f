-- Every time stamp on a ticket that can be read, with its wall-clock time.
WITH texts AS (
    SELECT unnest([created, current_status.changed, responses[1]]) AS stamp FROM tickets
    UNION SELECT unnest(histories).created FROM tickets
)
SELECT stamp, try_strptime(translate(stamp[:-10], '/t', '-T'), '%Y-%m-%dT%H:%M:%S') AS wall_time
FROM texts
WHERE regexp_full_match(stamp[:-10], '\d{4}[-/]\d\d?[-/]\d\d?[Tt]\d\d?:\d\d?:\d\d?') AND stamp NOT LIKE '0000%'
