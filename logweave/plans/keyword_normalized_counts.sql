-- Keyword popularity per period after folding case, spacing and Unicode composition.
WITH r AS (
  SELECT CASE WHEN log_day BETWEEN '20220601' AND '20220614' THEN 1
              WHEN log_day BETWEEN '20220701' AND '20220714' THEN 2 END AS period, keyword,
    trim(regexp_replace(lower(nfc_normalize(keyword)), '\s+', ' ', 'g')) AS keyword_norm
  FROM search_log WHERE keyword IS NOT NULL
)
SELECT period, keyword_norm, count(*) AS searches, count(DISTINCT keyword) AS variants
FROM r WHERE period IS NOT NULL AND keyword_norm <> '' GROUP BY ALL
