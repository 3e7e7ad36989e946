-- Lower-cased keyword tokens per period: occurrences and rows containing them.
WITH r AS (
  SELECT row_number() OVER () AS rid, CASE WHEN log_day BETWEEN '20220601' AND '20220614' THEN 1
              WHEN log_day BETWEEN '20220701' AND '20220714' THEN 2 END AS period, lower(keyword) AS k
  FROM search_log WHERE keyword IS NOT NULL
), t AS (SELECT rid, period, unnest(string_split(k, ' ')) AS token FROM r WHERE period IS NOT NULL)
SELECT period, token, count(*) AS occurrences, count(DISTINCT rid) AS searches
FROM t WHERE token <> '' GROUP BY ALL
