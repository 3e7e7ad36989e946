-- Events whose id is shorter than 11 characters.
SELECT id FROM activity_event WHERE length(id) < 11
