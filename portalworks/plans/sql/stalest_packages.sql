SELECT row_number() OVER (ORDER BY days DESC, package)::INT AS position, package, owner_email, owner_division, rate,
    iso_time::DATE AS last_day, iso_time::DATE + period AS due_day, days
FROM public_packages
WHERE is_active AND is_retired IS NOT NULL AND days > period
QUALIFY position <= 5
