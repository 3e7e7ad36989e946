-- Each user's most searched keyword per period (ties to the smallest keyword).
WITH p AS (
  SELECT CASE WHEN log_day BETWEEN '20220601' AND '20220614' THEN 1
              WHEN log_day BETWEEN '20220701' AND '20220714' THEN 2 END AS period, user_id, keyword
  FROM search_log WHERE user_id IS NOT NULL AND keyword IS NOT NULL
), c AS (
  SELECT period, user_id, keyword, count(*) AS search_count FROM p WHERE period IS NOT NULL GROUP BY ALL
)
SELECT period, user_id, keyword, search_count FROM (
  SELECT *, row_number() OVER (PARTITION BY period, user_id ORDER BY search_count DESC, keyword) AS rn FROM c)
WHERE rn = 1
