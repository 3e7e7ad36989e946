-- One search row per event id.
SELECT DISTINCT * FROM search_log
