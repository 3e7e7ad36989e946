-- Period-one rows whose user (NULL matching NULL) never searched in period two.
SELECT * FROM search_log a
WHERE log_day BETWEEN '20220601' AND '20220614'
  AND NOT EXISTS (SELECT 1 FROM search_log b WHERE b.log_day BETWEEN '20220701' AND '20220714'
                  AND b.user_id IS NOT DISTINCT FROM a.user_id)
