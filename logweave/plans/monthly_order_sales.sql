-- Per month of the order date: rows, orders, quantity and sales; undated rows under NULL.
WITH p AS (
  SELECT order_no, amount, quantity,
    string_split(replace(replace(order_date, '.', '/'), '-', '/'), '/') AS parts
  FROM sheet_row
), o AS (
  SELECT order_no, amount, quantity,
    CASE WHEN len(parts) = 3 THEN CASE WHEN length(parts[1]) = 4 THEN parts[3] ELSE parts[1] END END AS day,
    CASE WHEN len(parts) = 3 THEN parts[2] END AS month,
    CASE WHEN len(parts) = 3 THEN CASE WHEN length(parts[1]) = 4 THEN parts[1] ELSE parts[3] END END AS year
  FROM p
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(day, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
                    AND regexp_full_match(year, '[0-9]+')
          THEN try_cast(try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) END AS valid_date
FROM o
)
SELECT CAST(date_trunc('month', valid_date) AS DATE) AS month, count(*) AS order_rows, count(DISTINCT order_no) AS orders,
  sum(quantity) FILTER (WHERE NOT isnan(quantity)) AS quantity, sum(amount) FILTER (WHERE NOT isnan(amount)) AS sales
FROM dated GROUP BY 1
