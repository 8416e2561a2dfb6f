WITH cells AS (
    SELECT column_name, CASE WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT IN ('', 'nan', '-nan') THEN cell END AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(cell) AS filled_count, count(DISTINCT cell) AS distinct_count,
    1 - filled_count / row_count AS missing_rate, distinct_count <= 1 AS is_constant
FROM cells
GROUP BY column_name
