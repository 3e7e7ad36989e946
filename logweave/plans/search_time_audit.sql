-- Per search-log day: missing, unparsable, late and early timestamps.
WITH r AS (
  SELECT log_day, datetime AS t,
    CAST(CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(datetime AS TIMESTAMP) END AS DATE) AS d,
    strptime(log_day, '%Y%m%d')::DATE AS day
  FROM search_log
)
SELECT log_day, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS missing,
  count(*) FILTER (WHERE t IS NOT NULL AND d IS NULL) AS unparsable,
  count(*) FILTER (WHERE d < day) AS late, count(*) FILTER (WHERE d > day) AS early
FROM r GROUP BY log_day
