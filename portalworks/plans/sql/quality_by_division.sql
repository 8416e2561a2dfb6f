SELECT owner_division AS division, count(DISTINCT package) FILTER (score IS NOT NULL) AS packages,
    count(score) AS scored, count(*) - count(score) AS not_scored, count(*) FILTER (grade = 'Bronze') AS bronze,
    count(*) FILTER (grade = 'Silver') AS silver, count(*) FILTER (grade = 'Gold') AS gold, avg(score) AS mean_score
FROM public_resources LEFT JOIN quality_scores_run USING (package, resource_no)
WHERE is_active AND (holds_files OR is_stored)
GROUP BY owner_division
