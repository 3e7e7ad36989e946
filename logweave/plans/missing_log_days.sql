-- Every day from 2022-04-01 to 2022-07-14 with viewing and search row counts.
WITH spine AS (
  SELECT strftime(d, '%Y%m%d') AS day
  FROM generate_series(DATE '2022-04-01', DATE '2022-07-14', INTERVAL 1 DAY) AS t(d)
), v AS (SELECT log_date AS day, count(*) AS n FROM view_log GROUP BY 1),
s AS (SELECT log_day AS day, count(*) AS n FROM search_log GROUP BY 1)
SELECT spine.day, coalesce(v.n, 0) AS view_rows, coalesce(s.n, 0) AS search_rows,
       coalesce(v.n, 0) = 0 AND coalesce(s.n, 0) = 0 AS missing
FROM spine LEFT JOIN v USING (day) LEFT JOIN s USING (day)
