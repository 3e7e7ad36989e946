-- Contracts holding at least 1% of viewing rows.
WITH per AS (
  SELECT _source.Contract AS contract, count(*) AS row_count, count(DISTINCT log_date) AS days
  FROM view_log GROUP BY _source.Contract
), tot AS (SELECT count(*) AS n FROM view_log)
SELECT contract, row_count, row_count / n AS share, days FROM per, tot WHERE row_count >= 0.01 * n
