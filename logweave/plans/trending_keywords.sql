-- Keyword popularity per period over all rows, with a distinct rank.
WITH c AS (
  SELECT CASE WHEN log_day BETWEEN '20220601' AND '20220614' THEN 1
              WHEN log_day BETWEEN '20220701' AND '20220714' THEN 2 END AS period, keyword, count(*) AS search_count
  FROM search_log GROUP BY ALL
)
SELECT period, keyword, search_count,
  row_number() OVER (PARTITION BY period ORDER BY search_count DESC, keyword ASC NULLS LAST) AS rank
FROM c WHERE period IS NOT NULL
