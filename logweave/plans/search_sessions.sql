-- Searches of each user in sessions that end with a pause of more than 30 minutes.
WITH r AS (
  SELECT user_id, keyword,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(datetime AS TIMESTAMP) END AS t
  FROM search_log WHERE user_id IS NOT NULL
), g AS (
  SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE AS opens FROM r WHERE t IS NOT NULL
), s AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY t) AS session FROM g
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end,
  (epoch_us(max(t)) - epoch_us(min(t))) / 1000000 AS duration_seconds, count(*) AS searches,
  count(DISTINCT keyword) AS keywords
FROM s GROUP BY user_id, session
