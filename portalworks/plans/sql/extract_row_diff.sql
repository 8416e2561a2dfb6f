WITH was AS (
    SELECT later, permits.* EXCLUDE (row_id, extract_date) FROM permits JOIN extract_pairs ON extract_date = earlier
), now AS (
    SELECT later, permits.* EXCLUDE (row_id, extract_date) FROM permits JOIN extract_pairs ON extract_date = later
), changes AS (
    SELECT 'added' AS change, * FROM (FROM now EXCEPT ALL FROM was)
    UNION ALL
    SELECT 'removed', * FROM (FROM was EXCEPT ALL FROM now)
)
SELECT later AS extract_date, change, count(*) AS copies, * EXCLUDE (later, change) FROM changes GROUP BY ALL
