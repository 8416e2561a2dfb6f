-- Each extract but the first, with the one before it.
SELECT extract_date AS later, lag(extract_date) OVER (ORDER BY extract_date) AS earlier
FROM (SELECT DISTINCT extract_date FROM permits)
QUALIFY earlier IS NOT NULL
