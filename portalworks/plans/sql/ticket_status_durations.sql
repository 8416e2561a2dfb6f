SELECT ticket_key, step_no, to_status AS status, lag(to_status) OVER steps AS previous_status,
    wall_time AS started_at, lead(wall_time) OVER steps AS ended_at, date_diff('second', started_at, ended_at) AS seconds
FROM ticket_steps LEFT JOIN ticket_times USING (stamp)
WINDOW steps AS (PARTITION BY ticket_key ORDER BY step_no)
