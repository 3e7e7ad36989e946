-- Per keyword: rows in each period, change and ratio.
WITH c AS (
  SELECT keyword, count(*) FILTER (WHERE log_day BETWEEN '20220601' AND '20220614') AS count_t6,
         count(*) FILTER (WHERE log_day BETWEEN '20220701' AND '20220714') AS count_t7
  FROM search_log WHERE keyword IS NOT NULL GROUP BY keyword
)
SELECT keyword, count_t6, count_t7, count_t7 - count_t6 AS change,
       CASE WHEN count_t6 > 0 THEN count_t7 / count_t6 END AS ratio
FROM c WHERE count_t6 + count_t7 > 0
