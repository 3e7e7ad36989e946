-- One activity event per id.
SELECT DISTINCT * FROM activity_event
