SELECT measure.id AS measure_id, replace(replace(measure.m, '&amp;', '&'), chr(10), ' ') AS measure_name,
    measure.it AS interval_type, measure.vt AS value_type,
    IF(regexp_full_match(measure.da, ' *[+-]?\d+ *'), TRY_CAST(measure.da AS BIGINT), NULL) AS decimal_accuracy,
    measure.dd AS desired_direction, replace(measure.c[1], '&amp;', '&') AS category,
    replace(measure.ds, '&amp;', '&') AS data_source_notes, measure.cp AS city_perspective_note,
    to_date.number AS year_to_date_variance, budget.number AS budget_variance,
    point.y AS year, point.p AS period, IF(isnan(point.v), NULL, point.v) AS measure_value
FROM (SELECT measure, unnest(measure.vs) AS point FROM dashboard_measures WHERE len(measure.c) = 1)
LEFT JOIN dashboard_numbers AS to_date ON to_date.text = coalesce(point.yv, measure.yv)
LEFT JOIN dashboard_numbers AS budget ON budget.text = coalesce(point.bv, measure.bv)
