-- One viewing export document per id.
SELECT * FROM (SELECT DISTINCT * FROM view_log)
