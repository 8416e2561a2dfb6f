WITH RECURSIVE named AS (
    SELECT * FROM (SELECT ticket_key, unnest(flatten([[link.inward, link.outward] FOR link IN links])) AS other FROM tickets)
    WHERE other IN (SELECT ticket_key FROM tickets)
), reachable (ticket_key, member) AS (
    SELECT ticket_key, ticket_key FROM tickets
    UNION
    SELECT reachable.ticket_key, step.other
    FROM reachable JOIN (FROM named UNION SELECT other, ticket_key FROM named) AS step ON step.ticket_key = member
)
SELECT reachable.ticket_key, first(member ORDER BY created, member) AS origin_key, count(*) AS family_size,
    count(*) FILTER (resolution IS NULL) AS open_tickets
FROM reachable JOIN tickets ON tickets.ticket_key = member
GROUP BY reachable.ticket_key
