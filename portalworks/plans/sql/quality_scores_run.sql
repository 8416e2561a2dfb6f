SELECT package, resource_no, resource.name AS resource_name, IF(holds_files, 'filestore', 'datastore') AS store_type,
    owner_division AS division, metadata, metadata_code, freshness, freshness_code, accessibility, accessibility_code,
    IF(holds_files, 0, cells.completeness) AS completeness,
    IF(holds_files, 'Not Applicable', cells.completeness_code) AS completeness_code,
    IF(holds_files, 0, names.usability) AS usability,
    IF(holds_files, 'Not Applicable', names.usability_code) AS usability_code,
    IF(holds_files, 0.41 * metadata + 0.41 * freshness + 0.18 * accessibility,
        0.35 * metadata + 0.35 * freshness + 0.15 * accessibility + 0.1 * cells.completeness + 0.05 * names.usability) AS score,
    CASE WHEN round(score, 9) <= 0.6 THEN 'Bronze' WHEN round(score, 9) <= 0.8 THEN 'Silver' ELSE 'Gold' END AS grade,
    TIMESTAMP '2026-09-01' AS recorded_at
FROM public_resources
JOIN metadata_scores USING (package, resource_no)
JOIN freshness_scores USING (package)
JOIN accessibility_scores USING (package, resource_no)
LEFT JOIN completeness_scores AS cells USING (package, resource_no)
LEFT JOIN usability_scores AS names USING (package, resource_no)
WHERE is_active AND (holds_files OR cells.completeness IS NOT NULL)
