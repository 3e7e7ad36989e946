-- Users per pair of period labels, and their share of all shifted users.
WITH shift AS (
WITH p AS (
  SELECT CASE WHEN log_day BETWEEN '20220601' AND '20220614' THEN 1
              WHEN log_day BETWEEN '20220701' AND '20220714' THEN 2 END AS period, user_id, keyword
  FROM search_log WHERE user_id IS NOT NULL AND keyword IS NOT NULL
), c AS (
  SELECT period, user_id, keyword, count(*) AS n FROM p WHERE period IS NOT NULL GROUP BY ALL
), top AS (
  SELECT period, user_id, keyword FROM (
    SELECT *, row_number() OVER (PARTITION BY period, user_id ORDER BY n DESC, keyword) AS rn FROM c) WHERE rn = 1
), lab AS (
  SELECT period, user_id, arg_min(label, (priority, label)) AS label FROM user_label GROUP BY ALL
), u AS (
  SELECT t6.user_id, t6.keyword AS key_word_t6, t7.keyword AS key_word_t7
  FROM top t6 JOIN top t7 ON t6.user_id = t7.user_id AND t6.period = 1 AND t7.period = 2
  WHERE t6.user_id NOT IN (SELECT user_id FROM test_account WHERE user_id IS NOT NULL)
), o AS (
  SELECT u.*, l6.label AS category_t6, l7.label AS category_t7 FROM u
  LEFT JOIN lab l6 ON l6.user_id = u.user_id AND l6.period = 1
  LEFT JOIN lab l7 ON l7.user_id = u.user_id AND l7.period = 2
)
SELECT user_id, key_word_t6, key_word_t7, category_t6, category_t7,
  CASE WHEN category_t6 = category_t7 THEN 'Unchanged' WHEN category_t6 <> category_t7 THEN 'Changed' END AS trending_type,
  CASE WHEN category_t6 = category_t7 THEN 'Unchanged' ELSE category_t6 || '-' || category_t7 END AS previous
FROM o
)
SELECT category_t6, category_t7, count(*) AS users, count(*) / (SELECT count(*) FROM shift) AS share
FROM shift GROUP BY ALL
