-- Order dates split into day, month and year, with the validated date.
WITH p AS (
  SELECT workbook, row_num, order_date,
    string_split(replace(replace(order_date, '.', '/'), '-', '/'), '/') AS parts
  FROM sheet_row
), o AS (
  SELECT workbook, row_num, order_date,
    CASE WHEN len(parts) = 3 THEN CASE WHEN length(parts[1]) = 4 THEN parts[3] ELSE parts[1] END END AS day,
    CASE WHEN len(parts) = 3 THEN parts[2] END AS month,
    CASE WHEN len(parts) = 3 THEN CASE WHEN length(parts[1]) = 4 THEN parts[1] ELSE parts[3] END END AS year
  FROM p
)
SELECT *, CASE WHEN regexp_full_match(day, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
                    AND regexp_full_match(year, '[0-9]+')
          THEN try_cast(try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) END AS valid_date
FROM o
