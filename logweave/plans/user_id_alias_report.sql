-- Digit-only user ids equal once leading zeros are removed.
WITH ids AS (
  SELECT user_id, count(*) AS n FROM search_log WHERE regexp_full_match(user_id, '[0-9]+') GROUP BY user_id
), c AS (
  SELECT CASE WHEN ltrim(user_id, '0') = '' THEN '0' ELSE ltrim(user_id, '0') END AS canonical, n FROM ids
)
SELECT canonical, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows FROM c GROUP BY canonical HAVING count(*) >= 2
