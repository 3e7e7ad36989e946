-- The distinct issue states, NULL included.
SELECT DISTINCT payload.issue.state AS state FROM activity_event
