-- The creation and the logged status changes of each ticket, in order.
SELECT ticket_key, 1 AS step_no, NULL::VARCHAR AS from_status, 'Created' AS to_status, created AS stamp FROM tickets
UNION ALL
SELECT ticket_key, 1 + row_number() OVER (PARTITION BY ticket_key ORDER BY place DESC)::INT,
    entry.items[1].from_text, entry.items[1].to_text, entry.created
FROM (SELECT ticket_key, unnest(histories) AS entry, generate_subscripts(histories, 1) AS place FROM tickets)
WHERE entry.items[1].field = 'status'
