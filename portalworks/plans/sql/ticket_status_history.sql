WITH steps AS (
    SELECT * FROM ticket_steps
    UNION ALL
    SELECT ticket_key, step_no + 1, to_status, current_status.status, current_status.changed
    FROM (SELECT * FROM ticket_steps QUALIFY step_no = max(step_no) OVER (PARTITION BY ticket_key))
    JOIN tickets USING (ticket_key)
    WHERE step_no > 1 AND current_status.status IS NOT NULL AND current_status.status IS DISTINCT FROM to_status
)
SELECT ticket_key, step_no, opened.wall_time AS created, resolution IS NOT NULL AS resolved, from_status, to_status,
    moved.wall_time AS status_at
FROM steps JOIN tickets USING (ticket_key)
LEFT JOIN ticket_times AS opened ON opened.stamp = tickets.created
LEFT JOIN ticket_times AS moved ON moved.stamp = steps.stamp
