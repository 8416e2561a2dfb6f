-- Every spelling of a day in the inspections and tenders that fits %Y-%m-%d, with the day it names.
WITH visits AS (
    SELECT unnest(service.inspections) AS visit FROM (SELECT unnest(services) AS service FROM establishments)
), texts AS (
    SELECT unnest([issue_date, closing_date, date_awarded]) AS text FROM tenders
    UNION SELECT unnest(suppliers).date_awarded FROM tenders
    UNION SELECT visit.inspection_date FROM food_findings
    UNION SELECT unnest(infraction.prosecutions).outcome_date FROM food_findings
    UNION SELECT visit.inspection_date FROM visits
    UNION SELECT unnest(details).outcome_date FROM (SELECT unnest(visit.infractions).details AS details FROM visits)
)
SELECT text, try_strptime(replace(text, '/', '-'), '%Y-%m-%d')::DATE AS day
FROM texts
WHERE regexp_full_match(text, '\d{4}[-/]\d\d?[-/]\d\d?') AND text NOT LIKE '0000%' AND day IS NOT NULL
