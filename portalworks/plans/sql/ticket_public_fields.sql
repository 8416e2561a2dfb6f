SELECT ticket_key, trim(summary, blank) AS ticket_name,
    list_aggregate([trim(name, blank) FOR name IN inquiry_sources], 'string_agg', ', ') AS inquiry_source,
    list_aggregate([trim(name, blank) FOR name IN divisions], 'string_agg', ', ') AS division,
    coalesce(request_type, 'Unknown') AS request_type, wall_time AS first_response,
    [entry.items[1].to_text FOR entry IN histories IF entry.items[1].field = 'Public Description'][1] AS public_description,
    coalesce(array_to_string([link.inward FOR link IN links], ','), '') AS linked_tickets
FROM (SELECT *, E' \t\n\r\f' || chr(11) AS blank FROM tickets)
LEFT JOIN ticket_times ON stamp = responses[1]
