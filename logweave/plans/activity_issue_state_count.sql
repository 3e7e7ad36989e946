-- Distinct issue states, NULL counting as one.
SELECT count(*) AS count FROM (SELECT DISTINCT payload.issue.state FROM activity_event)
