-- Users with rows in both periods.
SELECT user_id FROM search_log WHERE user_id IS NOT NULL AND log_day BETWEEN '20220601' AND '20220614'
INTERSECT
SELECT user_id FROM search_log WHERE user_id IS NOT NULL AND log_day BETWEEN '20220701' AND '20220714'
