-- Per day, the contract with the most viewing rows and its share.
WITH per AS (
  SELECT log_date, _source.Contract AS contract, count(*) AS row_count FROM view_log GROUP BY ALL
), ranked AS (
  SELECT *, sum(row_count) OVER (PARTITION BY log_date) AS day_rows,
    row_number() OVER (PARTITION BY log_date ORDER BY row_count DESC, contract NULLS LAST) AS place
  FROM per
)
SELECT log_date, contract, row_count, CAST(day_rows AS BIGINT) AS day_rows, row_count / day_rows AS share
FROM ranked WHERE place = 1
