-- Label-list ids with several labels in a period or with stray white space.
WITH per AS (SELECT period, user_id, count(DISTINCT label) AS labels FROM user_label GROUP BY ALL),
f AS (SELECT *, labels >= 2 AS multi, user_id <> trim(user_id, E' \t\n\r\x0B\x0C') AS spaced FROM per)
SELECT period, user_id,
  CASE WHEN multi AND spaced THEN 'both' WHEN multi THEN 'multiple_labels' WHEN spaced THEN 'whitespace' END AS issue,
  labels
FROM f WHERE multi OR spaced
