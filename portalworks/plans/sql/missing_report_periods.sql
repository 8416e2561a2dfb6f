WITH reports AS (
    SELECT split(path, '/')[2] AS site, split(path, '/')[3] AS cadence, split(path, '/')[4] AS period
    FROM landed_files
    WHERE feed = 'page_views' AND site IS NOT NULL
), latest AS (
    SELECT site,
        coalesce(max(try_strptime(period, '%Y%m%d')) FILTER (cadence = 'weekly' AND period ~ '\d{8}'), '2018-12-30') AS week,
        coalesce(max(try_strptime(period, '%Y%m')) FILTER (cadence = 'monthly' AND period ~ '\d{6}'), '2018-12-01') AS month,
        coalesce(max(try_strptime(period, '%Y')) FILTER (cadence = 'yearly' AND period ~ '\d{4}'), '2018-01-01') AS year
    FROM reports
    GROUP BY site
), series AS (
    SELECT site, 'weekly' AS cadence, week + INTERVAL 1 DAY AS first_day, INTERVAL 7 DAY AS step FROM latest
    UNION ALL SELECT site, 'monthly', month + INTERVAL 1 MONTH, INTERVAL 1 MONTH FROM latest
    UNION ALL SELECT site, 'yearly', year + INTERVAL 1 YEAR, INTERVAL 1 YEAR FROM latest
)
SELECT site, cadence, day::DATE AS period_begin, (day + step)::DATE - 1 AS period_end
FROM (SELECT *, unnest(range(first_day, TIMESTAMP '2026-09-01', step)) AS day FROM series)
WHERE period_end < DATE '2026-09-01'
