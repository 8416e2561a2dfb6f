WITH facts AS (
    SELECT package, days, rate, days IS NULL OR rate IS NOT DISTINCT FROM 'real-time' AS is_exempt,
        rate IN ('as available', 'will not be refreshed') AS is_unscheduled,
        IF(rate = 'bi-weekly', 14, period) AS span,
        IF(days > span, days - span, 0) / span AS behind,
        CASE WHEN rate = 'daily' THEN 7 WHEN span <= 14 THEN 4 WHEN span < 365 THEN 2 ELSE 0.5 END::DOUBLE AS penalty,
        CASE WHEN is_unscheduled THEN 1 WHEN behind > penalty THEN 0 ELSE 1 - (behind / penalty) ** 2 END AS by_period,
        CASE WHEN days > 1095 THEN 0 WHEN days > 730 THEN 1 - (days / 1095) ** 2 ELSE 1 END AS by_age
    FROM public_packages
)
SELECT package, days, IF(is_exempt, 1, list_avg([by_period, by_age])) AS freshness,
    CASE WHEN is_exempt THEN ''
        WHEN round(behind, 1) > 0 THEN printf('~refresh_rate:%s~periods_behind:%.1f', rate, behind)
        WHEN is_unscheduled AND days > 730 THEN '~refresh_rate:' || rate || '~stale' ELSE '' END AS freshness_code
FROM facts
