-- Per keyword: the ten keywords with the largest share of common users, of at least three.
WITH s AS (
  SELECT DISTINCT user_id, trim(regexp_replace(lower(nfc_normalize(keyword)), '\s+', ' ', 'g')) AS keyword
  FROM search_log
  WHERE keyword IS NOT NULL AND user_id NOT IN (SELECT user_id FROM test_account WHERE user_id IS NOT NULL)
), k AS (SELECT keyword, count(*) AS users FROM s WHERE keyword <> '' GROUP BY keyword
), p AS (
  SELECT a.keyword, b.keyword AS related, count(*) AS shared
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.keyword <> b.keyword GROUP BY ALL HAVING count(*) >= 3
), r AS (
  SELECT p.keyword, related, shared, shared / (k.users + o.users - shared) AS similarity
  FROM p JOIN k ON p.keyword = k.keyword JOIN k o ON related = o.keyword
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY similarity DESC, shared DESC, related) AS INT) AS rank,
  related, shared, similarity
FROM r QUALIFY rank <= 10
