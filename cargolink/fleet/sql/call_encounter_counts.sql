-- Each cleaned call with the meetings that began within an hour of it.
-- uses: clean_port_calls, ship_meetings
SELECT c.*, count(date_start) AS meetings, min(date_start) AS first_meeting,
    max(date_start) AS last_meeting
FROM clean_port_calls c
LEFT JOIN ship_meetings m ON m.vessel = c.vessel
    AND date_start BETWEEN date_arrive - to_hours(1) AND date_depart + to_hours(1)
GROUP BY ALL
