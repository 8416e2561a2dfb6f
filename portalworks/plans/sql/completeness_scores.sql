SELECT *, IF(missing_rate < 0.5, 1, 1 - missing_rate) AS completeness,
    IF(missing_rate >= 0.495, '~significant_missing_data', '') AS completeness_code
FROM (
    SELECT package, resource_no, row_count, sum(row_count - filled_count)::BIGINT AS missing_cells,
        missing_cells / (row_count * count(*)) AS missing_rate
    FROM stored_column_profile
    WHERE row_count > 0
    GROUP BY package, resource_no, row_count
)
